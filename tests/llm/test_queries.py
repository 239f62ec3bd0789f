"""The corpus jobs over whole folders of tables, with rows made up for the tests."""

import hashlib
import os
import random
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tvlens.llm import queries

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
PAGES = "page_id long, url string, html string"
EMBEDDINGS = "vec_id long, embedding array<float>, label int"


def sentences(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, sentences(i, 40 + i), "en", "ab"[i % 2], 0) for i in range(12)]
    # made-up addresses; 20 is a copy of 19, and 21 and 22 have nothing to keep
    rows += [(19, sentences(19, 60) + " write to jo@example.com", "en", "a", 0), (20, sentences(19, 60) + " write to jo@example.com", "en", "b", 0),
             (21, None, "en", None, None), (22, "", None, "a", 0)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{root}/documents.parquet")
    return root, {r[0]: r[1] for r in rows}


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name, schema in (("documents", DOCUMENTS), ("pages", PAGES), ("embeddings", EMBEDDINGS)):
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [
    queries.page_archive, queries.source_mix, queries.nearest_vectors, queries.unrepeated_documents, queries.packed_pieces,
    queries.url_verdicts, queries.personal_data_report, queries.document_languages, queries.near_duplicate_classes,
    queries.document_fingerprints, queries.ngram_linked_documents, queries.document_collocations, corpus_pipeline.run],
    ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_report_of_personal_data(spark, folder):
    root, texts = folder
    got = {r["doc_id"]: r for r in queries.personal_data_report(spark, root).collect()}
    start = texts[19].index("jo@")
    span = f"email:{start}:{start + 14}"
    assert set(got) == set(texts) and got[19]["n_email"] == 1 and got[19]["spans"] == span
    assert got[19]["base_sha256"] == hashlib.sha256(span.encode()).hexdigest()
    assert got[21]["base_sha256"] == hashlib.sha256(b"").hexdigest() and got[21]["n_email"] == 0


def test_checksums_of_packed_pieces(spark, folder):
    root, texts = folder
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    seen = dict.fromkeys(texts, 0)
    for p in sorted(queries.packed_pieces(spark, root).collect(), key=lambda p: (p["doc_id"], p["start"])):
        ids = [*tokenizer.encode(texts[p["doc_id"]] or "", add_special_tokens=False).ids, 1]
        piece = ids[p["start"]:p["start"] + p["length"]]
        assert p["start"] == seen[p["doc_id"]] and p["doc_tokens"] == len(ids)
        assert p["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in piece))
        seen[p["doc_id"]] += len(piece)
    assert all(seen.values())


def test_held_out_labels(spark, folder):
    root, texts = folder
    got = {r["doc_id"]: r for r in queries.document_languages(spark, root).collect()}
    assert {k: r["held_out"] for k, r in got.items()} == {k: zlib.crc32(str(k).encode()) % 4 == 2 for k in texts}
    assert {r["lang_pred"] for k, r in got.items() if k < 21} == {"en"} and got[21]["lang_pred"] == got[22]["lang_pred"] == "und"


def test_pipeline_keeps_one_copy_and_hides_personal_data(spark, folder):
    root, texts = folder
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, root)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(kept) == set(texts) - {20, 21, 22}
    assert "jo@" not in kept[19] and kept[3] == texts[3]
    pieces = corpus_pipeline.run(spark, root).collect()
    assert {p["doc_id"] for p in pieces} <= set(kept) and sum(p["length"] for p in pieces) > 0
