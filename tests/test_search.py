"""Name search through the substring index, checked against a brute-force scan."""

from decklens.operators import archetypes as arch


def _brute(terms, names):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return sorted((tid, cid) for tid, term in terms for cid, name in names
                  if name is not None and term.translate(low) in name.translate(low))


def test_contains_matches_brute_force(spark):
    # Made-up names and terms: ASCII case folds, CJK and % / _ compare literally.
    names = [(1, "Blue-Eyes White Dragon"), (2, "blue%dragon"), (3, "青眼白龙"), (4, "A_b"), (5, ""), (6, None),
             (7, "Ｂlue")]
    terms = [(10, "DRAGON"), (11, "%"), (12, "_"), (13, "白龙"), (14, ""), (15, "ｂ"), (16, "zz"), (17, "e-e")]
    cards = spark.createDataFrame(names, "card_id bigint, name string")
    t = spark.createDataFrame(terms, "term_id bigint, term string")
    got = sorted((r["term_id"], r["card_id"]) for r in arch.contains_matches(t, cards).collect())
    assert got == _brute(terms, names)


def test_resolve_card_names_prefers_exact(spark):
    dim = spark.createDataFrame([(5, 0, "Dragon"), (3, 0, "Red Dragon"), (4, 3, "Dragon"), (9, 0, "dragon")],
                                "card_id bigint, alias bigint, name string")
    terms = spark.createDataFrame([(1, "Dragon"), (2, "DRAGON"), (3, "nothing")], "term_id bigint, term string")
    got = {r["term_id"]: (r["card_id"], r["match_kind"], r["match_count"])
           for r in arch.resolve_card_names(terms, dim).collect()}
    assert got == {1: (5, "exact", 1), 2: (3, "contains", 3), 3: (None, None, 0)}
