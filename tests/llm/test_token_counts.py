"""Token counts of chunked texts against the library's encoding of the whole text. All texts are made up."""

import os
import random

import pytest
import sentencepiece

from callscope.llm import jobs, pieces, token_counts

SCRAPS = ["a", "b", "the ", "  ", "ing", "漢", "𠀀", "\n", "\x00", "é", "aaaa", "    ", "-", "==", " x", "1", "🎉🎉", "▁", "<s>"]


@pytest.fixture(scope="module")
def model() -> bytes:
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_spliced_chunks_count_as_the_whole_text(model):
    library, rng = sentencepiece.SentencePieceProcessor(model_proto=model), random.Random(1)
    for _ in range(3000):
        scraps = rng.sample(SCRAPS, rng.choice([3, 6, len(SCRAPS)]))
        text = "".join(rng.choices(scraps, k=rng.randint(1, 150)))
        assert token_counts.count_pieces(library, text, rng.randint(5, 60), rng.randint(1, 10)) == len(library.encode(text)), text


@pytest.mark.parametrize("text", ["a" * 400_000, "=-" * 100_000, "漢字" * 60_000, "word " * 60_000])
def test_huge_texts_without_variety(model, text):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert token_counts.count_pieces(library, text) == len(library.encode(text))


def test_count_tokens_of_odd_rows(spark, model):
    texts = [None, "", " ", "naïve 漢字", "word " * 5000, "word " * 5000]
    docs = spark.createDataFrame([(i // 2 * 2 or None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    got = token_counts.count_tokens(docs, model, 4096).collect()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    sizes = [len(library.encode(t or "")) for t in texts]
    want = [(i // 2 * 2 or None, len((t or "").encode()), n, n > 4096) for i, (t, n) in enumerate(zip(texts, sizes))]
    assert [tuple(r) for r in got] == want
    assert token_counts.count_tokens(docs.where("false"), model, 4096).count() == 0


def test_job_counts_every_document(spark, sf0001):
    got = jobs.count_document_tokens(spark, sf0001)
    assert got.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert got.count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
