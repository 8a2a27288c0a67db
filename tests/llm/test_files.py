import pytest

from ridetally.llm import files
from ridetally.llm.token_store import TokenStore, write_token_store
from ridetally.llm.tokenizing import vocabulary_path
from ridetally.llm.web_archive import WebArchive, write_archive
from tests.llm.corpus import PAGE_SCHEMA, documents
from tests.support import frame, collect_sorted_rows


@pytest.fixture(scope="module")
def mounted(spark, tmp_path_factory):
    """Mount a local directory at a ViewFS URI that only Hadoop's mount table can resolve."""
    target = tmp_path_factory.mktemp("mounted").as_uri()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.corpus.link./shared", target
    )
    return "viewfs://corpus/shared"


@pytest.mark.parametrize(
    ("folder", "address"),
    [
        ("file:/data/a 100% store", "/data/a 100% store"),
        ("s3a://example/a store", "s3://example/a%20store"),
        ("hdfs://example:8020/run#1", "hdfs://example:8020/run%231"),
    ],
)
def test_converts_hadoop_paths_to_arrow_uris(folder, address):
    assert files.to_arrow_uri(folder) == address


def test_token_store_round_trips_on_viewfs(spark, mounted):
    path = f"{mounted}/not yet/tokens"
    write_token_store(
        documents(["one two", None]), path, vocabulary_path("byte_bpe_50k.json"), 0
    )
    actual = TokenStore(spark, path).documents()
    assert collect_sorted_rows(actual, "doc_id", "start", "n_tokens") == [
        (0, 0, 3),
        (1, 3, 1),
    ]


def test_web_archive_round_trips_on_viewfs(spark, mounted):
    pages = frame(PAGE_SCHEMA, [(1, "http://example.com/", "<p>text")])
    path = f"{mounted}/archive"
    write_archive(pages, path)
    assert collect_sorted_rows(WebArchive(spark, path).lookup(pages), "payload") == [
        (b"<p>text",)
    ]
