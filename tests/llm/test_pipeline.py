"""End-to-end tests for the corpus pipeline, covering each stage's output and edge-case inputs."""

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline
from roadledger.llm.packing import assemble_sequences
from roadledger.llm.queries import PACKING_TOKENIZER, read_table, tokenizer_path
from roadledger.scratch import materialize
from tests.llm.corpus import documents, edge_case_rows, random_text


def test_each_stage_handles_injected_cases(spark, tmp_path):
    toxic = [
        (doc_id, f"{random_text(doc_id, 20)} you clod {random_text(-doc_id, 20)}")
        for doc_id in range(100, 160)
    ]
    clean = [(doc_id, random_text(doc_id)) for doc_id in range(200, 300)]
    long_line = random_text(7, 5000)
    injected = [
        (300, f"{random_text(200)}\n{random_text(300)}"),
        (301, long_line),
        (302, f"{long_line} more"),
    ]
    injected += [(303, "Mail kim@example.com")]
    labels = [(doc_id, int(doc_id < 200)) for doc_id, _ in toxic[:-5] + clean]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs_df = documents(spark, edge_case_rows() + toxic + clean + injected)
    outputs = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        rows = docs_df.collect()
        assert docs_df.dtypes == input_dtypes and {row.score for row in rows} == {
            "extra"
        }
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )
        outputs[name] = sorted(((row.doc_id, row.text) for row in rows), key=repr)

    assert outputs["toxicity"] == sorted(edge_case_rows() + clean + injected, key=repr)
    assert set(outputs["line_dedup"]) ^ set(outputs["toxicity"]) == {
        injected[0],
        (300, random_text(300)),
    }
    near_duplicates = {
        injected[2],
        edge_case_rows()[1],
        edge_case_rows()[2],
        (None, None),
    }
    assert outputs["simhash_near_dedup"] == sorted(
        set(outputs["line_dedup"]) - near_duplicates, key=repr
    )
    assert set(outputs["pii"]) ^ set(outputs["simhash_near_dedup"]) == {
        injected[3],
        (303, "Mail [EMAIL]"),
    }

    pieces_df = materialize(
        corpus_pipeline.pack(spark, docs_df, str(tmp_path)), "pieces"
    )
    assert pieces_df.filter("piece = 0").count() == len(outputs["pii"])
    email_piece = pieces_df.filter("doc_id = 303").first()
    sequence = (
        assemble_sequences(pieces_df)
        .filter(f"sequence_id = {email_piece.sequence_id}")
        .first()
    )
    *token_ids, eos_id = np.frombuffer(sequence.ids, "<u4")[
        email_piece.offset : email_piece.offset + email_piece.length
    ].tolist()
    assert (
        Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER)).decode(token_ids)
        == "Mail [EMAIL]"
        and eos_id == 0
    )


def test_empty_corpus_produces_empty_output(spark, sample_dir, tmp_path):
    for table in ("documents", "labels"):
        read_table(spark, sample_dir, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_redaction_limits_arrow_batch_size(spark, configure, tmp_path):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "64m"})
    docs_df = spark.range(0, 2000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('some words ', 1000) AS text"
    )
    redacted_df = corpus_pipeline.redact(spark, docs_df, str(tmp_path))
    sizes_df = redacted_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    assert sizes_df.selectExpr("sum(n) > 22000000", "max(n) < 2000000").first() == (
        True,
        True,
    )
