"""Calendar-period jobs: labels, tumbling totals, top lists and the report page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.config import DEFAULT_TOP_N
from decklens.operators import calendar as cal_ops
from decklens.operators import usage
from decklens.operators.ranking import rank_within
from decklens.plans.inputs import Inputs
from decklens.schemas import MEASURES

DEFAULT_LABELS = ("Day_2024_5_15", "Week_2024_19", "Month_2024_5", "Season_2024_2")


def _calendar_usage(inp: Inputs) -> DataFrame:
    return cal_ops.calendar_card_usage(usage.whole_deck_usage(inp.parsed, inp.lookup))


def calendar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal_ops.calendar_labels(Inputs(spark, data_dir).parsed)


def calendar_card_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _calendar_usage(Inputs(spark, data_dir))


def top_cards_overall(spark: SparkSession, data_dir: str, label: str = "Month_2024_4",
                      n: int = DEFAULT_TOP_N) -> DataFrame:
    return cal_ops.top_cards_overall(_calendar_usage(Inputs(spark, data_dir)), label, n)


def _report_rows(inp: Inputs, labels, n: int, image_path: str) -> DataFrame:
    cal = _calendar_usage(inp).filter(F.col("label").isin(*labels))
    top = rank_within(cal, ["label"], n).select("label", "rank", "card_id", *MEASURES)
    return cal_ops.ranked_report_table(top, inp.dimension, image_path)


def ranked_report_table(spark: SparkSession, data_dir: str, labels=DEFAULT_LABELS, n: int = DEFAULT_TOP_N,
                        image_path: str = cal_ops.DEFAULT_IMAGE_PATH) -> DataFrame:
    return _report_rows(Inputs(spark, data_dir), labels, n, image_path)

