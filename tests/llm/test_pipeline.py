import shutil

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallyflow.llm.queries import END_ID, TRAINING_VOCABULARY
from tallyflow.llm.tables import stored
from tallyflow.llm.tokenizing import vocabulary_path
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import documents, read_stored_rows


def test_each_stage_transforms_previous_stage_output(spark, corpus, corpus_tables):
    labels = dict(read_stored_rows(corpus_tables, "labels", "doc_id", "quality"))
    high_quality_text = next(
        text for doc_id, text in corpus if labels.get(doc_id) and text.count("\n") > 5
    )
    # A copy with different line breaks passes line dedup, so near-dedup has to remove it.
    reflowed_id = 3_000_000
    docs = documents(
        spark, [*corpus, (reflowed_id, high_quality_text.replace("\n", " "))]
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))

    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, str(corpus_tables))
        assert result_df.dtypes == docs.dtypes
        docs = stored(result_df)
        outputs[name] = collect_rows(docs.select("doc_id", "text"))

    accepted_ids = {doc_id for doc_id, _ in outputs["quality_classifier"]}
    assert (
        np.mean([(doc_id in accepted_ids) == label for doc_id, label in labels.items()])
        > 0.95
    )
    min_words = {
        name: min(len(brute_force.words(row[1])) for row in outputs[name])
        for name in outputs
    }
    assert min_words["quality_classifier"] < 20 <= min_words["quality_rules"]
    lines = [line for _, text in outputs["line_dedup"] for line in text.split("\n")]
    assert len(lines) == len(set(lines)) and len(outputs["line_dedup"]) < len(
        outputs["quality_rules"]
    )
    assert {
        row[0] for row in set(outputs["line_dedup"]) - set(outputs["near_dedup"])
    } == {reflowed_id}
    assert docs.filter("n_chars != length(text)").isEmpty()

    packed_df = corpus_pipeline.packing(
        spark, docs.filter("doc_id >= 0 AND doc_id < 1000"), ""
    )
    tokenizer = Tokenizer.from_file(vocabulary_path(TRAINING_VOCABULARY))
    pieces = collect_rows(packed_df.orderBy("doc_id", "piece").select("ids"))
    input_rows = sorted(row for row in outputs["near_dedup"] if row[0] in range(1000))
    expected = [
        token
        for _, text in input_rows
        for token in (*tokenizer.encode(text).ids, END_ID)
    ]
    assert np.frombuffer(b"".join(ids for (ids,) in pieces), "<u4").tolist() == expected


def test_pipeline_handles_empty_input(spark, corpus_tables, tmp_path):
    schema = pq.read_schema(corpus_tables / "documents.parquet")
    pq.write_table(schema.empty_table(), tmp_path / "documents.parquet")
    shutil.copy(corpus_tables / "labels.parquet", tmp_path)
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed_df.columns)
    assert_rows_equal(packed_df, [])
