import os

from pyspark.sql import functions as F

import corpus_pipeline
from cumulus.llm import packing
from cumulus.llm.queries import rank_file


def test_stages_keep_clean_documents_and_pack_the_rest(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, kept, odd).checkpoint()
        assert result.schema.simpleString() == kept.schema.simpleString(), name
        assert 0.75 * kept.count() <= result.count() <= kept.count(), name
        kept = result
    packed = corpus_pipeline.pack(spark, kept, odd).select(F.explode("pieces.doc_id").alias("doc_id"))
    assert packed.select("doc_id").distinct().count() == kept.select("doc_id").distinct().count()


def test_packed_sequences_hold_every_token(spark, odd):
    docs = spark.createDataFrame([(1, "one text"), (1, "another text"), (None, "no id"), (2, "long " * 5000)],
                                 "doc_id long, text string")
    found = []
    for row in corpus_pipeline.pack(spark, docs, odd).collect():
        assert len(row.ids) == 4 * sum(p.length for p in row.pieces) <= 4 * 2048
        found += [(p.doc_id, p.piece, bytes(row.ids[4 * p.offset:4 * (p.offset + p.length)])) for p in row.pieces]
    wanted = [(r.doc_id, r.piece, bytes(r.ids)) for r in packing.tokenized_pieces(docs, rank_file()).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)
