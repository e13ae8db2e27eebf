"""The corpus pipeline's stages: columns with the names of helpers stay, and the mixture is written in its order."""

import corpus_pipeline
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snapdiff.llm.mixing import mix_sources


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int").write.parquet(f"{out}/labels.parquet")
    return out


def test_columns_named_like_helpers_stay(spark, folder):
    text = F.when(F.col("doc_id") % 2 == 1, F.concat(F.lit("the quiet river runs past village "), F.col("doc_id"))).otherwise(F.lit("$$$ BUY $$$ NOW $$$"))
    docs = spark.range(60).toDF("doc_id").select("doc_id", text.alias("text"), F.lit("s").alias("source"), *[F.col("doc_id").alias(c) for c in ("_quality", "_text_key", "mix_block", "mix_copy")])
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert kept.count() and kept.where("_quality <> doc_id or _text_key <> doc_id or mix_block <> doc_id or mix_copy <> doc_id").isEmpty(), name


def test_the_mixture_is_in_order(spark, folder):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2700, "a").otherwise("b").alias("source"), F.lit("x y").alias("text")).coalesce(1)
    written = [(r.doc_id, r.source) for r in corpus_pipeline.mix(spark, docs, folder).collect()]
    assert written == [(r.doc_id, r.source) for r in mix_sources(docs).orderBy("mix_block", "mix_rank").collect()]
    share = lambda rows: sum(s == "b" for _, s in rows) / len(rows)
    assert share(written[: len(written) // 4]) == pytest.approx(share(written), rel=0.3)


def test_python_gets_long_texts_in_small_batches(spark):
    docs = spark.range(3000, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 2000).alias("text"))
    corpus_pipeline.pack(spark, docs.limit(1), "")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    found = [r.bytes for r in docs.mapInArrow(sizes, "bytes long").collect()]
    assert sum(found) > 3000 * 10_000 and max(found) < 2 * corpus_pipeline.BATCH_BYTES
