"""End-to-end and per-stage tests for the corpus pipeline. The spam and the password are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from needmap.llm.bpe import Vocabulary
from needmap.session import materialize_as_table, get_shared_dir
from tests.llm.support import documents, preserves_other_columns, prose
from tests.support import assert_same_rows, records


def write_labels(directory, labels):
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    pq.write_table(
        pa.table([list(labels), list(labels.values())], schema=schema),
        directory / "labels.parquet",
    )


def test_packed_sequences_reflect_every_stage(spark, tmp_path):
    clean_texts = {n: prose(n, 90) for n in range(30)}
    texts = {n: f"{text}\nPage {n} of our site" for n, text in clean_texts.items()}
    texts |= {n: f"buy{n} " * 70 for n in range(30, 60)}
    texts |= {
        60: None,
        61: clean_texts[4].lower(),
        62: f"{prose(62, 3000)} password=swordfish9 Bakelo.",
    }
    shared_body = "\n".join(prose(n, 25) for n in range(100, 108))
    texts |= {
        n: f"{shared_body}\n{prose(n, 3)}" for n in range(200, 224)
    } | dict.fromkeys(range(224, 227), shared_body)
    documents(spark, texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    write_labels(tmp_path, {n: int(n < 30) for n in range(60)})

    scratch_dirs_before = set(Path(get_shared_dir(spark)).glob("scratch-*"))
    tokenizer = Tokenizer.from_str(Vocabulary.load("byte_bpe_50k.json").definition)
    ids_by_doc = {}
    for row in records(corpus_pipeline.run(spark, str(tmp_path)).orderBy("start")):
        ids_by_doc.setdefault(row["doc_id"], []).extend(
            np.frombuffer(row["ids"], "<u4").tolist()
        )
    expected = clean_texts | {
        0: texts[0],
        200: texts[200],
        62: f"{prose(62, 3000)} password=<SECRET> Bakelo.",
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    } == expected
    assert (
        len(set(Path(get_shared_dir(spark)).glob("scratch-*")) ^ scratch_dirs_before)
        == 1
    )


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path, name, stage):
    write_labels(tmp_path, {})
    prose_rows = [(3, prose(3, 200_000)), (None, prose(4, 30)), (5, prose(5, 30))]
    rows = [(1, None), (2, ""), *prose_rows, prose_rows[-1]]
    docs = materialize_as_table(
        documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    )
    result_df = stage(spark, docs, str(tmp_path))
    actual = records(result_df)
    if name == "packing":
        assert_same_rows(
            [(row["doc_id"],) for row in actual if row["start"] == 0],
            [row[:1] for row in rows],
        )
    else:
        expected = {"quality": rows[2:], "near_dedup": [rows[0], *prose_rows]}.get(
            name, rows
        )
        assert_same_rows([(row["doc_id"], row["text"]) for row in actual], expected)
        assert result_df.dtypes == docs.dtypes and preserves_other_columns(actual)
    assert records(stage(spark, docs.limit(0), str(tmp_path))) == []
