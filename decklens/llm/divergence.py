"""How far the word use of each source lies from that of other sources in its language.

Only fixed-width digests of terms are shuffled. The terms themselves stay in a stored table of partial
counts and are read back for the few that the report shows, and once as minimum and maximum per digest, which
tells whether two terms share one; such terms are then counted apart.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decklens.llm.common import arrow_schema, cut_lineage, parts_of, per_batch, read
from decklens.llm.runs import ASCII_LETTERS, Runs
from decklens.session import broadcast_if_small, checkpoint_dir

PARTIAL = "lang string, term string, docs long, held array<struct<source:string,n:long>>"
#: What identifies a kept term: its digest, and its number among kept terms with that digest (0 if alone).
KEY = ["lang", "digest", "nth"]


def partial_counts(docs: DataFrame) -> DataFrame:
    """Documents of each term by language, and its occurrences by source, summed up within batches."""
    schema = arrow_schema(PARTIAL)
    held_type = schema.field("held").type

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms = Runs(batch.column("text"), lambda data: ASCII_LETTERS[data] | (data > 127))
        lang, source = batch.column("lang").dictionary_encode(), batch.column("source").dictionary_encode()
        langs, sources = lang.indices.to_numpy().astype(np.int64), source.indices.to_numpy()
        n_terms, n_sources = max(1, len(terms.runs)), len(source.dictionary)
        text, term, times = terms.per_text()
        keys, at, docs_with = np.unique((langs[text] * n_terms + term) * n_sources + sources[text], return_inverse=True, return_counts=True)
        n = np.bincount(at, times, len(keys)).astype(np.int64)
        of_lang, first = np.unique(keys // n_sources, return_index=True)
        held = pa.StructArray.from_arrays([source.dictionary.take(pa.array(keys % n_sources)), pa.array(n)], fields=list(held_type.value_type))
        return pa.RecordBatch.from_arrays([
            lang.dictionary.take(pa.array(of_lang // n_terms)), terms.runs.take(pa.array(of_lang % n_terms)),
            pa.array(np.add.reduceat(docs_with, first).astype(np.int64) if len(first) else docs_with.astype(np.int64)),
            pa.ListArray.from_arrays(pa.array(np.append(first, len(keys)), pa.int32()), held, type=held_type)], schema=schema)

    def run(batches):
        for batch in batches:
            for part in parts_of(batch, 16 << 20):
                yield count(part)

    return docs.select("text", "lang", "source").mapInArrow(run, PARTIAL)


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a new table in the shared folder, whose columns can be read one by one."""
    path = f"{checkpoint_dir(df.sparkSession)}/terms-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def kept_terms(partial: DataFrame, min_docs: int) -> DataFrame:
    """Terms in at least ``min_docs`` documents of their language: KEY and term."""
    # A digest is in as many documents as any of its terms, so no term is lost here.
    frequent = partial.groupBy("lang", "digest").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs).drop("docs")
    frequent = broadcast_if_small(cut_lineage(frequent))
    spread = cut_lineage(partial.select("lang", "digest", "term").join(frequent, ["lang", "digest"], "left_semi").distinct()
                         .groupBy("lang", "digest").agg(F.min("term").alias("term"), F.max("term").alias("last")))
    shared = broadcast_if_small(spread.filter("term <> last").select("lang", "digest"))
    apart = (partial.join(shared, ["lang", "digest"], "left_semi").groupBy("lang", "digest", "term")
             .agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs)
             .select("lang", "digest", F.row_number().over(Window.partitionBy("lang", "digest").orderBy("term")).alias("nth"), "term"))
    return cut_lineage(spread.filter("term = last").select("lang", "digest", F.lit(0).alias("nth"), "term").unionByName(apart))


def share(count: str, size: str) -> Column:
    """1 + floor(1000000000 * (count + 2) / size) in whole numbers, exact up to 10^14 occurrences."""
    return F.expr(f"1 + (({count} + 2) * 31250) div {size} * 32000 + (({count} + 2) * 31250 % {size}) * 32000 div {size}")


def distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def distances_between_sources(terms: DataFrame) -> DataFrame:
    """Sums of the distance of every two sources (lang, a, b with a < b) over all ``terms`` (lang, held, sizes).

    Each row is one term with its counts by source number; a source without it counts 0.
    """
    def make():
        def add(batch):
            langs = batch.column("lang")
            for lang in langs.unique().to_pylist():
                rows = batch.filter(pc.equal(langs, lang))
                size = np.array(rows.column("sizes")[0].as_py(), np.int64)
                held = rows.column("held")
                row = np.repeat(np.arange(len(rows)), held.value_lengths().to_numpy())
                count = np.full((len(rows), len(size)), 2, np.int64)
                count[row, held.flatten().field("nth_source").to_numpy()] += held.flatten().field("n").to_numpy()
                whole, rest = np.divmod(count * 31250, size)
                p = 1 + whole * 32000 + rest * 32000 // size
                for a in range(len(size) - 1):
                    one, others = p[:, a:a + 1], p[:, a + 1:]
                    for b, value in enumerate(((one - others) ** 2 // (one + others)).sum(axis=0).tolist(), a + 1):
                        yield lang, a, b, value
        return add

    sums = per_batch(terms.select("lang", "held", "sizes"), "lang string, a int, b int, value long", make)
    return sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10, digest_bits: int = 64) -> DataFrame:
    """Distances between sources, and the terms that set each source apart: lang, source, part, item, value, rank.

    Part ``pair`` lists all other sources of the language, the farthest first; part ``term`` the ``top`` terms that
    the source uses more than its language does. Terms are runs of letters, in at least ``min_docs`` documents of the
    language. Nulls in text, lang and source count as empty, repeated rows count each, an empty table gives none, and
    further columns are left out. A source without terms is compared too; without kept terms all distances are 0.
    Work on pairs of sources grows with their number squared, as the result does.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    partial = stored(partial_counts(docs).withColumn("digest", F.shiftright(F.xxhash64("term"), 64 - digest_bits)))
    kept = kept_terms(partial, min_docs)
    alone = broadcast_if_small(kept.filter("nth = 0").select(*KEY))
    apart = broadcast_if_small(kept.filter("nth > 0"))
    counts = (partial.select("lang", "digest", "held").join(alone, ["lang", "digest"])
              .unionByName(partial.join(apart, ["lang", "digest", "term"]).select("lang", "digest", "held", "nth"))
              .select(*KEY, F.inline("held")).groupBy("source", *KEY).agg(F.sum("n").alias("n")))
    counts = cut_lineage(counts)

    n_kept = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_kept"))
    of_lang = Window.partitionBy("lang")
    sources = cut_lineage(
        docs.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(n_kept, "lang", "left").fillna(0, ["total", "n_kept"])
        .select("lang", "source", (F.col("total") + 2 * F.col("n_kept")).alias("size"),
                (F.sum("total").over(of_lang) + 2 * F.col("n_kept")).alias("lang_size"),
                (F.row_number().over(of_lang.orderBy("source")) - 1).alias("nth_source")))

    numbered = counts.join(broadcast_if_small(sources), ["lang", "source"])
    sizes = sources.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("nth_source", "size"))), lambda s: s["size"]).alias("sizes"))
    terms = cut_lineage(numbered.groupBy(*KEY).agg(F.collect_list(F.struct("nth_source", "n", "source", "size", "lang_size")).alias("held"),
                                                   F.sum("n").alias("lang_n")))
    sums = distances_between_sources(terms.join(broadcast_if_small(sizes), "lang"))
    one = sources.select("lang", "source", F.col("nth_source").alias("nth"))
    other = sources.select("lang", F.col("source").alias("item"), F.col("nth_source").alias("nth_other"))
    pairs = (one.join(other, "lang").filter("nth <> nth_other")  # every pair is a row of the result
             .withColumns({"a": F.least("nth", "nth_other"), "b": F.greatest("nth", "nth_other")})
             .join(sums, ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    of_source = Window.partitionBy("lang", "source")
    typical = (terms.select(*KEY, "lang_n", F.inline("held")).withColumns({"p": share("n", "size"), "q": share("lang_n", "lang_size")})
               .filter("p > q").withColumn("value", distance("p", "q"))
               # Ties stay until the terms are known, which decide among them.
               .withColumn("place", F.rank().over(of_source.orderBy(F.desc("value")))).filter(F.col("place") <= top)
               .join(kept, KEY).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    ranked = F.row_number().over(of_source.orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", ranked).unionByName(typical.withColumn("rank", ranked).filter(F.col("rank") <= top))


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of all documents, and their typical terms."""
    return source_divergence(read(spark, data_dir, "documents"))
