"""Synthetic labelled samples for an unlabelled corpus.

Real keys are random by construction, so they are simulated with random strings drawn from common
key alphabets. Identifiers are generated in common naming styles from words in the corpus and
words that are common in source code.
"""

import random
import re
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, lit, xxhash64

from ridetally.llm.batches import Batches, Columns, map_batches
from ridetally.runtime import materialize

# Alphabets commonly used for keys and tokens.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
)

# Words that are common in identifiers.
_CODE_WORDS = """
    abstract access account add address after application array attribute base batch before block
    buffer build cache call change check child class client close code column command config
    connection content context control convert count create current data default delete directory
    display document element enable encode error event exception execute factory field file filter
    find format frame from function get global group handler header http image index input instance
    interface item json key length level line list load local manager map max message method min
    model module name network node number object offset option output page parameter parse path
    position process property provider query queue read record remove request resource response
    result run schema search select server service session set size source start state status stream
    string system table test text thread timeout to type update user valid value version view window
    with write
""".split()

_WORD = re.compile(r"\b[A-Za-z][a-z]*\b")
_SAMPLES_PER_TEXT = 12
_CODE_WORD_TEXT_COUNT = 500


def bootstrap_samples(docs: DataFrame, max_documents: int = 1000) -> DataFrame:
    """Generate `token` and `is_random` rows from up to `max_documents` ids sampled by hash."""
    sampled_ids = docs.select("doc_id").orderBy(xxhash64("doc_id")).limit(max_documents)
    texts = docs.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id", "semi")
    code_texts = docs.sparkSession.range(_CODE_WORD_TEXT_COUNT).select(
        "id", lit(" ".join(_CODE_WORDS))
    )
    seeded = texts.union(code_texts).select(
        xxhash64("doc_id", "text"), coalesce("text", lit(""))
    )
    # Materialize: two Python steps in one task would each use a worker, and idle workers never exit.
    return materialize(
        map_batches(seeded, _generate_samples, "token string, is_random boolean"),
        "samples",
    )


def _generate_samples(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        samples = []
        for seed, text in zip(*batch.to_pydict().values()):
            rng = random.Random(seed)
            words = _WORD.findall(text) or _CODE_WORDS
            samples.append((max(words, key=len), False))
            for _ in range(_SAMPLES_PER_TEXT):
                key = rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(16, 64))
                samples += [
                    ("".join(key), True),
                    (_random_identifier(rng, words), False),
                ]
        yield list(zip(*samples))


def _random_identifier(rng: random.Random, words: list[str]) -> str:
    parts = rng.choices(words, k=rng.randint(2, 6))
    if rng.random() < 0.2:
        number = rng.choice([rng.randrange(100), rng.randrange(1990, 2040)])
        parts.insert(rng.randint(1, len(parts)), str(number))
    if rng.random() < 0.03:
        parts.append(rng.choice(string.ascii_lowercase + string.digits) * 16)
    case_fn = rng.choice(
        [str.lower, str.lower, str.capitalize, str.capitalize, str.upper]
    )
    name = rng.choice(["", "", "_", "_", "-", "/"]).join(map(case_fn, parts))
    return rng.choice([f"_{name}", f"__{name}__"]) if rng.random() < 0.1 else name
