"""End-to-end pipeline tests with known inputs. All texts and PII are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from deedbook.errors import MissingInputError
from deedbook.llm.queries import WORD_TOKENIZER
from deedbook.llm.tokenizing import TokenizerFile
from deedbook.storage.scratch import stage_to_parquet
from tests.llm.corpus import documents, generate_prose


def test_each_stage_processes_previous_stage_output(spark):
    passage = generate_prose(50, 60)
    clean = {n: generate_prose(n, 150) for n in range(20)} | {
        20: generate_prose(20, 30_000),
        None: generate_prose(21, 90),
    }
    low_quality = {
        30: None,
        31: "",
        32: generate_prose(32, 49),
        33: "buy now " * 80,
        34: generate_prose(34, 200).upper(),
    }
    duplicates = {40: clean[0], 41: clean[1] + " again"}
    with_passage = {n: f"{generate_prose(n, 120)} {passage}" for n in (51, 52)} | {
        53: passage
    }
    with_pii = {
        60: f"{generate_prose(60, 70)} kim@mail.example.org {generate_prose(61, 70)}"
    }
    ids, texts = zip(
        *(clean | low_quality | duplicates | with_passage | with_pii).items(),
        (2, clean[2]),
    )
    extra_columns = {"lang": ["en"] * len(ids), "source": [None] * len(ids)}
    extra_columns |= dict.fromkeys(
        ["kept", "key", "n_words", "spans", "document"], ["own"] * len(ids)
    )
    docs = documents(spark, texts, ids, **extra_columns)
    docs = docs.withColumn("n_chars", length("text").cast("long"))

    without_passage = {n: generate_prose(n, 120) for n in (51, 52)}
    final_texts = (
        clean
        | without_passage
        | {60: with_pii[60].replace("kim@mail.example.org", "[EMAIL]")}
    )
    intermediate_texts = [
        clean | with_pii | others
        for others in (duplicates | with_passage, with_passage, without_passage)
    ]
    input_dtypes = docs.dtypes
    for (name, stage_fn), expected in zip(
        corpus_pipeline.STAGES, [*intermediate_texts, final_texts]
    ):
        docs = stage_to_parquet(stage_fn(spark, docs, ""))
        rows = docs.collect()
        assert docs.dtypes == input_dtypes
        assert {row["doc_id"]: row["text"] for row in rows} == expected
        assert len(rows) == len(expected) + (name == "quality_rules")
        assert all(row["n_chars"] == len(row["text"]) for row in rows)

    pieces = corpus_pipeline.pack_sequences(spark, docs, "").orderBy("piece").collect()
    reference_tokenizer = Tokenizer.from_str(
        TokenizerFile.read(WORD_TOKENIZER).definition
    )
    for doc_id, text in final_texts.items():
        token_bytes = b"".join(row["ids"] for row in pieces if row["doc_id"] == doc_id)
        assert np.frombuffer(token_bytes, "<u2").tolist() == [
            *reference_tokenizer.encode(text).ids,
            0,
        ]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, [], lang=[]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_publish_resumes_only_from_completed_stages(spark, tmp_path):
    source = str(tmp_path)
    target = tmp_path / "published"
    texts = [generate_prose(n, 60) for n in range(6)]
    documents(spark, texts).write.parquet(f"{source}/documents.parquet")
    with pytest.raises(MissingInputError):
        corpus_pipeline.publish(spark, source, str(target), start="packing")

    for (name, _), n_docs in zip(corpus_pipeline.STAGES, (5, 4, 3, 3)):
        documents(spark, texts[:n_docs]).write.parquet(str(target / name))
    funnel_df = corpus_pipeline.publish(spark, source, str(target), start="packing")
    assert [row[2:] for row in sorted(funnel_df.collect())] == [
        (6, 5),
        (5, 4),
        (4, 3),
        (3, 3),
        (3, 3),
    ]
    (sequence,) = spark.read.parquet(str(target / "sequences")).collect()
    assert sorted(sequence["doc_ids"]) == [0, 1, 2]
