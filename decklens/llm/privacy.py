"""Replace personal data in texts by made-up data of the same kind, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decklens.llm.common import cut_lineage, read
from decklens.session import broadcast_if_small

MALE = "Mr|Sir|Herr|Monsieur|Señor|Sr|Господин"
FEMALE = "Mrs|Ms|Miss|Madam|Frau|Madame|Señora|Sra|Госпожа"
#: Common first names, which show a person where no title does.
WOMEN = ("Maria|María|Marie|Anna|Anne|Ana|Mary|Elizabeth|Jennifer|Linda|Susan|Sarah|Karen|Laura|Emma|Julia|Sophie|Camille|Claire|Isabelle|"
         "Nathalie|Ursula|Monika|Petra|Sabine|Heike|Katharina|Carmen|Lucía|Isabel|Elena|Анна|Мария|Елена|Ольга|Наталья|Татьяна")
MEN = ("John|James|Robert|Michael|William|David|Richard|Joseph|Thomas|Daniel|Peter|Paul|Jean|Pierre|Michel|Philippe|Nicolas|Hans|Klaus|"
       "Jürgen|Wolfgang|Stefan|Andreas|José|Juan|Carlos|Luis|Miguel|Antonio|Javier|Иван|Сергей|Александр|Дмитрий|Алексей|Владимир")
TITLE = rf"(?:{MALE}|{FEMALE})\.? "
NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)*"
#: Country codes have one to three figures, and none begins another.
COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
NEXT = r"(?:\)?[ ./-]?\(?\d)"
PHONES = [
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]?\d{4}",
    # With a country code, in any grouping: as many figures as the country has, where that is fixed.
    rf"(?:\+|00(?=[1-9]\d{{0,2}}[ .-]))(?:[17]{NEXT}{{10}}|3[34](?: ?\(0\))?{NEXT}{{9}}|[2-9]\d{NEXT}{{6,12}})",
    r"0[1-9](?:[ .-]\d{2}){4}",  # French
    r"[6-9]\d{2}(?: \d{2}){3}",  # Spanish
    r"\(?0[1-9]\d{1,3}(?:\) ?| ?[/-] ?| )\d{3,4}[ -]?\d{2,4}",  # German
]
#: Kinds of personal data; of two that match at one place, the first counts.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "phone": rf"(?<![\w+])(?:{'|'.join(PHONES)})(?!\w)",
    "card": r"(?<![\w.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\w)",
    "person": rf"(?<!\p{{L}})(?:{TITLE}{NAME}(?: {NAME})?|(?:{WOMEN}|{MEN}) {NAME})",
}
ANY_KIND = "|".join(KINDS.values())

# Syllables that made-up names consist of, 16 for each script.
SYLLABLES = {"latin": "ba,de,fi,go,hu,ka,le,mi,no,pu,ra,se,ti,vo,wa,ze", "cyrillic": "ба,де,фи,го,ху,ка,ле,ми,но,пу,ра,се,ти,во,ва,зе"}


def stream(key: str, *parts: Column | str) -> Column:
    """64 hexadecimal digits that only the holder of ``key`` can work out."""
    return F.sha2(F.concat_ws("\0", F.lit(key), *parts), 256)


def same_shape(entity: Column, random: Column) -> Column:
    """``entity`` with letters for letters of their script and case, digits for digits, and all else kept."""
    digits = F.translate(random, "abcdef", "038572")
    def letters(alphabet: str) -> Column:
        return F.translate(random, "0123456789abcdef", alphabet)

    def swap(char: Column, i: Column) -> Column:
        at = i % 64 + 1
        return (F.when(char.rlike(r"\d"), F.substring(digits, at, F.lit(1)))
                .when(char.rlike(r"\p{IsCyrillic}"), F.substring(letters("авгдежиклмнопрст"), at, F.lit(1)))
                .when(char.rlike(r"\p{IsGreek}"), F.substring(letters("αβγδεζηθικλμνοπρ"), at, F.lit(1)))
                .when(char.rlike(r"\p{Lu}"), F.upper(F.substring(letters("abcdefghiklmnopr"), at, F.lit(1))))
                .when(char.rlike(r"\p{L}"), F.substring(letters("abcdefghiklmnopr"), at, F.lit(1)))
                .otherwise(char))
    return F.array_join(F.transform(F.split(entity, ""), swap), "")


def made_up_name(word: Column, random: Column, syllables: Column | int, ending: str) -> Column:
    """A name in small letters and in the script of ``word``."""
    def spell(script: str) -> Column:
        known = F.split(F.lit(SYLLABLES[script]), ",")
        at = lambda i: F.conv(F.substring(random, i, F.lit(1)), 16, 10).cast("int") + 1
        return F.array_join(F.transform(F.sequence(F.lit(1), F.lit(syllables)), lambda i: F.element_at(known, at(i))), "")
    return F.when(word.rlike(r"\p{IsCyrillic}"), spell("cyrillic")).otherwise(F.concat(spell("latin"), F.lit(ending)))


def is_kind(entity: Column, kind: str) -> Column:
    return entity.rlike(f"^(?:{KINDS[kind]})$")


def title_of(person: Column) -> Column:
    return F.regexp_extract(person, f"^{TITLE}", 0)


def names_of(person: Column) -> Column:
    """The names of a person without the title; the last one is the family name."""
    return F.split(F.regexp_replace(person, f"^{TITLE}", ""), " ")


def unit(name: Column, is_given: Column) -> Column:
    """A name as what has a surrogate of its own, whatever its case and whoever bears it."""
    return F.concat(F.when(is_given, "given:").otherwise("family:"), F.lower(name))


def units(entity: Column) -> Column:
    """What of ``entity`` has surrogates of its own: each name of a person, all else as a whole."""
    names = names_of(entity)
    return F.when(is_kind(entity, "person"), F.transform(names, lambda name, i: unit(name, i < F.size(names) - 1))).otherwise(F.array(entity))


def surrogate(one: Column, attempt: Column, key: str) -> Column:
    """The made-up stand-in of a unit: always the same for one ``key`` and ``attempt``.

    E-mail addresses keep their form and last label, phone numbers their country code or leading
    0, card numbers get a right check digit, addresses of machines stay valid. Further attempts
    lengthen names, so they never run out.
    """
    again = F.when(attempt > 0, attempt.cast("string"))
    random = stream(key, one, again)
    byte = lambda i: F.conv(F.substring(random, 4 * i + 1, 4), 16, 10).cast("int") % 254 + 1
    tail = F.regexp_extract(one, r"\.[^.]+$", 0)
    email = F.concat(same_shape(F.substring(one, F.lit(1), F.length(one) - F.length(tail)), random), tail)
    country = F.regexp_extract(one, rf"^(?:(?:\+|00){COUNTRY}|\(?0)", 0)
    phone = F.concat(country, same_shape(F.substring(one, F.length(country) + 1, F.length(one)), random))
    body = same_shape(F.substring(one, F.lit(1), F.length(one) - 1), random)
    figures = F.reverse(F.split(F.regexp_replace(body, r"\D", ""), ""))
    doubled = F.transform(figures, lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    check = (10 - F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10) % 10
    return (F.when(one.startswith("given:"), F.concat(F.lit("given:"), made_up_name(one, random, 2 + attempt, "")))
            .when(one.startswith("family:"), F.concat(F.lit("family:"), made_up_name(one, random, 3 + attempt, "sen")))
            .when(is_kind(one, "email"), email).when(is_kind(one, "ip"), F.concat_ws(".", *(byte(i) for i in range(4))))
            .when(is_kind(one, "phone"), phone).otherwise(F.concat(body, check.cast("string"))))


def stand_in(entity: Column, settled: Callable[[Column], Column]) -> Column:
    """``entity`` rebuilt from the ``settled`` surrogates of its units. A person keeps title and gender."""
    title, names = title_of(entity), names_of(entity)
    female = title.rlike(rf"^(?:{FEMALE})\b") | ((title == "") & names[0].rlike(f"^(?:{WOMEN})$"))

    def rename(name: Column, i: Column) -> Column:
        is_given = i < F.size(names) - 1
        ending = F.when(is_given & ~name.rlike(r"\p{IsCyrillic}"), F.when(female, "na").otherwise("n")).otherwise("")
        made = F.concat(F.substring_index(settled(unit(name, is_given)), ":", -1), ending)
        return F.when(name == F.upper(name), F.upper(made)).otherwise(F.initcap(made))
    return F.when(is_kind(entity, "person"), F.concat(title, F.array_join(F.transform(names, rename), " "))).otherwise(settled(entity))


def clashes(found: DataFrame, key: str) -> DataFrame:
    """Units whose first surrogate is taken, with one of their own.

    Taken means that it stands for another unit too or is itself in the texts. Each round
    moves all but one of those that share a surrogate on, until none do.
    """
    # Made-up first names get an ending, so real ones count without it as well.
    real = cut_lineage(found.select(F.explode(F.array("unit", F.when(F.col("unit").startswith("given:"), F.regexp_replace("unit", "na?$", ""))
                                                      .otherwise(F.col("unit")))).alias("surrogate")).distinct().withColumn("real", F.lit(1)))
    tried = found.withColumn("attempt", F.lit(0))
    while True:
        tried = cut_lineage(tried.withColumn("surrogate", surrogate(F.col("unit"), F.col("attempt"), key)))
        shared = Window.partitionBy("surrogate").orderBy("attempt", "unit")
        marked = cut_lineage(tried.join(real, "surrogate", "left").withColumn(
            "move", (F.row_number().over(shared) > 1) | F.col("real").isNotNull()))
        if marked.filter("move").isEmpty():
            return tried.filter("attempt > 0")
        tried = marked.select("unit", (F.col("attempt") + F.col("move").cast("int")).alias("attempt"))


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every piece of personal data in ``text`` replaced by its surrogate.

    One e-mail address, number or name has one surrogate in all documents, and two never share
    one. Persons are known by a title or a common first name; their names are then replaced
    wherever else they stand in that text. All columns are kept; ``doc_id`` may repeat or be
    null. A null text stays null.
    """
    # Most texts have neither a figure, an @, a title nor a common first name: a quick look spares them the long pattern.
    text = F.col("text")
    likely = text.rlike("[0-9@]")
    for word in f"{MALE}|{FEMALE}|{WOMEN}|{MEN}".split("|"):
        likely = likely | text.contains(word)
    found = F.when(likely, F.regexp_extract_all("text", F.lit(f"(?:{ANY_KIND})"), F.lit(0)))
    in_text = docs.select("doc_id", F.explode(found).alias("entity")).select("doc_id", F.explode(units(F.col("entity"))).alias("unit"))
    moved = clashes(cut_lineage(in_text.select("unit").distinct()), key)
    own = (in_text.join(broadcast_if_small(moved), "unit").groupBy(F.col("doc_id").alias("moved_doc"))
           .agg(F.map_from_entries(F.collect_set(F.struct("unit", "surrogate"))).alias("moved_units")))

    def settled(one: Column) -> Column:
        return F.coalesce(F.col("moved_units")[one], surrogate(one, F.lit(0), key))
    # The other columns wait in a struct, so that their names cannot clash with those used here.
    aside = docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"))
    joined = aside.join(broadcast_if_small(own), F.col("doc_id").eqNullSafe(F.col("moved_doc")), "left")
    persons = F.array_distinct(F.filter("found", lambda e: is_kind(e, "person")))
    named = (joined.withColumn("found", found).withColumn("persons", persons)
             .withColumn("names", F.flatten(F.transform("persons", names_of)))
             .withColumn("made_up", F.flatten(F.transform("persons", lambda p: names_of(stand_in(p, settled)))))
             .withColumn("pattern", F.when(F.size("names") > 0, F.concat(
                 F.lit(rf"(?:{ANY_KIND}|(?<!\p{{L}})(?:"), F.array_join(F.array_distinct("names"), "|"), F.lit(r")(?!\p{L}))")))
                 .otherwise(f"(?:{ANY_KIND})"))
             .withColumn("found", F.when(F.size("names") > 0, F.regexp_extract_all("text", F.col("pattern"), F.lit(0))).otherwise(F.col("found"))))

    def replace(entity: Column) -> Column:
        at = F.array_position("names", entity).cast("int")
        return F.when(at > 0, F.get("made_up", at - 1)).otherwise(stand_in(entity, settled))
    woven = F.zip_with(F.split("text", F.col("pattern"), -1), F.transform("found", replace), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    replaced = F.when(F.size("found") > 0, F.array_join(woven, "")).otherwise(text)
    return named.select(*(replaced.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def documents_without_personal_data(spark: SparkSession, data_dir: str, key: str = "documents") -> DataFrame:
    """All documents with surrogates for personal data."""
    return with_surrogates(read(spark, data_dir, "documents"), key)
