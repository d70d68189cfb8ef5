"""Calendar-period usage: tumbling day, week, month and quarter totals of whole-deck
usage, their top lists and the report-page rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklens.config import DEFAULT_TOP_N
from decklens.functions import calendar as cal
from decklens.functions import cardbits as cb
from decklens.operators.ranking import rank_within
from decklens.operators.usage import sum_measures
from decklens.schemas import MEASURES
from decklens.session import broadcast_if_small

CALENDAR_COLUMNS = ["grain", "label", "period_end", "card_id"] + MEASURES

# Report page: link pattern of card images, and the texts shown for unknown cards.
DEFAULT_IMAGE_PATH = "/img/%d.jpg"
UNKNOWN_REPORT_NAME = "神秘卡片[{id}]"
UNKNOWN_REPORT_TYPE = "神秘类别"


def calendar_labels(days: DataFrame) -> DataFrame:
    """Labels, period ends, end flags and captions of each distinct ``day``."""
    d = F.col("day")
    return days.select("day").distinct().select(
        "day", cal.day_label(d).alias("day_label"), cal.week_label(d).alias("week_label"),
        cal.week_end(d).alias("week_end"), cal.month_label(d).alias("month_label"),
        cal.season_label(d).alias("season_label"),
        (F.dayofweek(d) == 7).alias("is_week_end"), (d == F.last_day(d)).alias("is_month_end"),
        (d == cal.quarter_end(d)).alias("is_season_end"),
        cal.day_caption(d).alias("day_caption"), cal.week_caption(d).alias("week_caption"))


def calendar_card_usage(whole: DataFrame) -> DataFrame:
    """Sums of whole-deck usage per grain, period label and card (running periods too)."""
    return (whole.select("card_id", *MEASURES, F.explode(cal.period_entries("day")).alias("p"))
            .groupBy("p.grain", "p.label", "p.period_end", "card_id")
            .agg(*sum_measures())
            .select(*CALENDAR_COLUMNS))


def top_cards_overall(calendar_usage: DataFrame, label: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top ``n`` cards of one calendar period by frequency, then total copies."""
    rows = calendar_usage.filter(F.col("label") == label)
    return (rank_within(rows, ["label"], n)
            .select("label", "rank", "card_id", *MEASURES))


def ranked_report_table(top_rows: DataFrame, dimension: DataFrame, image_path: str = DEFAULT_IMAGE_PATH) -> DataFrame:
    """Report-page rows: rank, image link, name, type description and counts."""
    dim = broadcast_if_small(dimension.select("card_id", "name", "type", F.lit(True).alias("_known")))
    joined = top_rows.join(dim, "card_id", "left")
    known = F.coalesce("_known", F.lit(False))
    before, _, after = image_path.partition("%d")
    url = F.concat(F.lit(before), F.col("card_id").cast("string"), F.lit(after)) if _ else F.lit(image_path)
    prefix, _, suffix = UNKNOWN_REPORT_NAME.partition("{id}")
    unknown_name = F.concat(F.lit(prefix), F.col("card_id").cast("string"), F.lit(suffix))
    return joined.select(
        "label", "rank", "card_id", url.alias("image_url"),
        F.when(known, F.col("name")).otherwise(unknown_name).alias("name"),
        F.when(known, cb.type_description("type")).otherwise(F.lit(UNKNOWN_REPORT_TYPE)).alias("type_description"),
        "frequency", "put_one", "put_two", "put_three")
