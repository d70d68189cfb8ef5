"""Empty tables, nulls in any column, repeated rows and extra columns named like the operators' own.
All rows are made up here."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from decklens.llm import (credentials, decontamination, embeddings, languages, near_duplicates, packing, privacy,
                          repeats, sharding, toxicity)

#: Names that the operators give to columns of their own.
CLASHING = ["a", "b", "n", "at", "key", "node", "band", "hub", "row", "word", "words", "window", "items", "entity", "surrogate", "attempt",
            "moved_doc", "moved_entities", "rank", "first", "past", "sequence", "sequence_id", "offset", "length", "piece", "start",
            "shard", "slot", "slot_part", "ring_cell", "ring_part", "cluster", "block", "component", "kept", "content", "score", "spans"]
ROWS = [(1, "Mr John Smith has the house with a garden", "en"), (1, "Mr John Smith has the house with a garden", "en"),
        (2, "write to js@mail.example.org about the garden", "en"), (3, None, None), (4, "", "en"), (None, "no id for this text", None),
        (None, None, None)]


@pytest.fixture(params=["rows", "empty"])
def docs(spark, request):
    table = spark.createDataFrame(ROWS if request.param == "rows" else [], "doc_id long, text string, lang string")
    return table.select("*", *[F.lit("x").alias(name) for name in CLASHING])


@pytest.fixture
def items(spark):
    return spark.createDataFrame([(1, "the garden"), (None, "the house"), (3, None)], "item_id long, text string").withColumn("word", F.lit(1))


PER_ROW = {
    "near duplicates": near_duplicates.near_duplicate_groups,
    "languages": lambda docs: languages.language_spans(docs, languages.learn_languages(docs)),
    "toxicity": lambda docs: toxicity.lexicon_density(docs, toxicity.learn_lexicon(docs.withColumn("toxic", F.lit(1)))),
    "repeats": repeats.without_repeats,
    "credentials": credentials.secret_spans,
    "surrogates": lambda docs: privacy.with_surrogates(docs, "k"),
    "packing": lambda docs: packing.pack(packing.token_pieces(docs, 64).withColumn("first", F.lit("x")), 64),
    "shards": lambda docs: sharding.deal_to_shards(docs.withColumn("size", F.lit(1)), "text", "size", ["doc_id", "text"], 3),
}


@pytest.mark.parametrize("operator", PER_ROW)
def test_one_row_comes_out_for_each_that_goes_in(docs, operator):
    rows = PER_ROW[operator](docs).select("doc_id").collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in docs.select("doc_id").collect())


def test_contamination_gives_one_row_per_id(docs, items):
    rows = decontamination.contamination(docs, items).collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.select("doc_id").collect()} and len({r.doc_id for r in rows}) == len(rows)
    assert not rows or {r.doc_id: r.n_hit for r in rows}[2] == 2


def test_nothing_is_contaminated_without_items(docs, items):
    assert decontamination.contamination(docs, items.limit(0)).filter("contaminated").isEmpty()


def test_surrogates_leave_other_columns_alone(docs):
    after = privacy.with_surrogates(docs, "k")
    assert after.columns == docs.columns
    assert after.drop("text").exceptAll(docs.drop("text")).isEmpty()


def test_a_repeated_vector_is_no_link_of_its_own(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0), (3, None, 0), (None, [1.0, 0.0], None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").select("*", *[F.lit("x").alias(n) for n in CLASHING])
    found = sorted((str(r.vec_id), r.n_links, r.component_id) for r in embeddings.near_vectors(vectors).collect())
    assert found == [("1", 1, 1), ("1", 1, 1), ("2", 1, 1), ("3", 0, 3), ("None", 0, None)]
    assert embeddings.near_vectors(vectors.limit(0)).count() == 0


def test_pipeline_stages_take_such_tables(spark, docs, items, tmp_path):
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    # Texts 1 and 2 hold benchmark items, 3 and 4 no language; rows without an id cannot be rejected.
    packed = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()
    assert [r.doc_id for r in packed] == [None] * docs.filter("doc_id IS NULL").count()
