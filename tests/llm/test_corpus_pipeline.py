from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ridetally.llm.tokenizing import vocabulary_path
from ridetally.runtime import materialize
from ridetally.sources.tables import table_path
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    unpack_token_ids,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import frame

LABEL_SCHEMA = "doc_id bigint, quality int"
CLEAN, JUNK = range(100, 220), range(300, 330)
# The password and the junk documents are synthetic test data.
TEXT_WITH_SECRET = f"{prose(7, 80)} password = hunter2hunter2"


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return each stage's output for clean text, junk, duplicates, a secret and edge cases."""
    texts = {n: prose(n, 80) for n in CLEAN} | {
        n: prose(n, 80).replace(" ", " | ") for n in JUNK
    }
    texts |= {
        400: prose(100, 80),
        401: prose(101, 80) + " postscript",
        402: TEXT_WITH_SECRET,
    }
    rows = [
        (n, text, "en", ("books", "web")[n % 2], len(text)) for n, text in texts.items()
    ]
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = frame(LABEL_SCHEMA, [(n, int(n in CLEAN)) for n in [*CLEAN, *JUNK]])
    labels.write.parquet(table_path(data_dir, "labels"))
    docs = with_conflicting_columns(
        frame(DOCUMENT_SCHEMA, rows + make_edge_case_rows())
    )
    results = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        results[name] = docs.collect()
    return results


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_filters_junk_and_short_texts_then_deduplicates(outputs):
    deduplicated_ids = [*CLEAN, 402, None, -7, 9, 50, 50]
    assert ids(outputs["quality_rules"]) == Counter([*deduplicated_ids, 400, 401, 50])
    assert ids(outputs["near_duplicates"]) == Counter(deduplicated_ids)


def test_secret_scan_changes_only_the_document_with_a_secret(outputs):
    input_texts = {row.text for row in outputs["near_duplicates"]}
    (redacted,) = [row for row in outputs["secret_scan"] if row.text not in input_texts]
    assert redacted.text == f"{prose(7, 80)} [REDACTED]" and redacted.n_chars == len(
        redacted.text
    )
    assert ids(outputs["secret_scan"]) == ids(outputs["near_duplicates"])


def test_source_mix_upsamples_rows_and_packing_preserves_all_tokens(outputs):
    row_counts = Counter(outputs["source_mix"])
    assert (
        row_counts.keys() <= set(outputs["secret_scan"])
        and max(row_counts.values()) == 2
    )
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    expected = defaultdict(Counter)
    packed = defaultdict(Counter)
    for row in outputs["source_mix"]:
        expected[row.doc_id].update(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1]
        )
    for piece in outputs["packing"]:
        packed[piece.doc_id].update(unpack_token_ids(piece.ids))
    assert packed == expected


def test_masking_preserves_null_texts(spark):
    masked = corpus_pipeline.mask_secrets(spark, documents([None, ""]), "")
    assert [(row.text, row.n_chars) for row in masked.collect()] == [
        (None, None),
        ("", 0),
    ]


def test_empty_corpus_produces_no_windows(spark, output_dir):
    documents([]).write.parquet(table_path(output_dir, "documents"))
    frame(LABEL_SCHEMA, []).write.parquet(table_path(output_dir, "labels"))
    assert corpus_pipeline.run(spark, output_dir).count() == 0
