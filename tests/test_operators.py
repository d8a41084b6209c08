"""Edge cases of the operators on small tables built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import (
    check_day,
    money_mean,
    money_total,
    parse_day,
    transaction_amount,
    transaction_type,
)
from ledgerlens.functions.text import capitalize_words, normalize_name, uppercase
from ledgerlens.operators.aggregates import exact_long_sum, sorted_values
from ledgerlens.operators.columns import normalize_column_names, select_columns
from ledgerlens.operators.dedup import group_count, keep_lowest, repeated_keys
from ledgerlens.operators.hierarchy import chain_to_top
from ledgerlens.operators.joins import integer_key, join_on_integer_text
from ledgerlens.operators.ranking import (
    top_ranked,
    with_cume_dist,
    with_dense_rank,
    with_ntile,
    with_partition_mean,
    with_rank,
    with_row_number,
)
from ledgerlens.plans.ledger import account_totals, lines_in_range


def test_type_and_amount_truth_table(spark):
    rows = [(None, 5.0), (5.0, None), (None, None), (5.0, 7.0), (0.0, 7.0), (-3.0, None)]
    df = spark.createDataFrame(rows, "w double, d double")
    got = [tuple(r) for r in df.select(transaction_amount("w", "d"),
                                        transaction_type("w", "d")).collect()]
    assert got == [(5.0, "CR"), (5.0, "DR"), (None, "CR"), (0.0, None), (0.0, None),
                   (-3.0, "DR")]


def test_parse_day_accepts_exact_days_only(spark):
    texts = ["2023-02-28", "2023-02-30", "31/12/2023", "2023-01-05 00:00:00", " 2023-03-04",
             "NA", None, "20230708", "2024-02-29", "12023-01-01", "2023-1-05",
             "0000-01-01", "2023-01-05\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day("t")).collect()]
    assert got == [dt.date(2023, 2, 28), None, None, None, None, None, None, None,
                   dt.date(2024, 2, 29), None, None, None, None]


def test_strict_parse_fails_on_bad_text(spark):
    df = spark.createDataFrame([("2023-02-30",)], "t string")
    with pytest.raises(Exception):
        df.select(parse_day("t", strict=True)).collect()


@pytest.mark.parametrize("bad", ["2024-13-01", "2024/01/01", "", "2024-01-01 00:00", 20240101])
def test_malformed_bound_is_an_error(bad):
    with pytest.raises(ValueError):
        check_day(bad)


def test_range_keeps_both_ends_and_reversed_range_is_empty(spark):
    df = spark.createDataFrame([("2024-01-08",), ("2024-01-21",), ("2024-01-22",), (None,)],
                               "DATE string")
    assert lines_in_range(df, "2024-01-08", "2024-01-21").count() == 2
    assert lines_in_range(df, "2024-01-21", "2024-01-08").count() == 0


def test_money_rounds_half_away_from_zero_once(spark):
    df = spark.createDataFrame([("a", 1.005), ("b", -1.005), ("c", 0.001), ("c", 0.004),
                                ("d", None)], "k string, x double")
    got = {r[0]: r[1] for r in df.groupBy("k").agg(money_total("x")).collect()}
    assert got == {"a": decimal.Decimal("1.01"), "b": decimal.Decimal("-1.01"),
                   "c": decimal.Decimal("0.01"), "d": None}
    mean = df.where("k = 'c'").agg(money_mean("x")).first()[0]
    assert mean == decimal.Decimal("0.00")


def test_exact_long_sum_null_when_empty_and_fails_on_overflow(spark):
    empty = spark.createDataFrame([(None,)], "x long")
    assert empty.agg(exact_long_sum("x")).first()[0] is None
    big = spark.createDataFrame([(2 ** 62,), (2 ** 62,)], "x long")
    with pytest.raises(Exception):
        big.agg(exact_long_sum("x")).collect()


def test_keep_lowest_is_idempotent_and_removes_reported_repeats(spark):
    rnd = random.Random(7)
    rows = []
    for line in range(400):
        key = (rnd.choice(["a", "b", None]), rnd.choice([1, 2, None]))
        rows.append((key[0], key[1], line, f"text {line}", float(line)))
    rows += rows[:30]  # exact copies share their line id
    df = spark.createDataFrame(rows, "k1 string, k2 int, LINE_ID long, txt string, amt double")
    kept = keep_lowest(df, ["k1", "k2"], "LINE_ID")
    expected = {}
    for r in rows:
        cur = expected.get((r[0], r[1]))
        if cur is None or r[2] < cur[2]:
            expected[(r[0], r[1])] = r
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected.values(), key=str)
    again = keep_lowest(kept, ["k1", "k2"], "LINE_ID")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(expected.values(), key=str)
    removed = len(rows) - kept.count()
    extra = repeated_keys(df, ["k1", "k2"]).agg(F.sum(F.col("count") - 1)).first()[0]
    assert removed == extra
    fast = keep_lowest(df, ["k1", "k2"], "LINE_ID", carry=["amt"]).collect()
    assert {(r.k1, r.k2): r.amt for r in fast} == {k: v[4] for k, v in expected.items()}
    assert group_count(df, ["k1", "k2"]).agg(F.sum("count")).first()[0] == len(rows)


def test_account_totals_with_both_amounts_and_no_deposits(spark):
    # two lines share a key (NULL type, amount 0); the lower LINE_ID's amounts count
    rows = [("A", "2024-01-10", 5.0, 7.0, 2), ("A", "2024-01-10", 9.0, 3.0, 1),
            ("B", "2024-01-11", 4.0, None, 3), ("B", "bad", 1.0, None, 4)]
    df = spark.createDataFrame(rows, "Account_No string, DATE string, WITHDRAWAL_AMT double, "
                                     "DEPOSIT_AMT double, LINE_ID long")
    from ledgerlens.plans.ledger import classify
    totals = {r[0]: (r[1], r[2]) for r in
              account_totals(classify(df), "2024-01-01", "2024-01-31").collect()}
    assert totals == {"A": (decimal.Decimal("9.00"), decimal.Decimal("3.00")),
                      "B": (decimal.Decimal("4.00"), None)}


def test_integer_key_cases(spark):
    texts = ["20", "020", " 20", "+20", "-5", "x", "30.0", "", "N/A", "4O", None,
             "99999999999999999999", "20\n", "20\t"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(integer_key("t")).collect()]
    assert got == [20, 20, 20, 20, -5, None, None, None, None, None, None, None, None, None]


def test_outer_joins_match_spark_joins(spark):
    left = spark.createDataFrame([(1, "10"), (2, "x"), (3, None), (4, "10"), (5, "30")],
                                 "id long, k string")
    right = spark.createDataFrame([("d10", 10), ("d20", 20), ("d30", 30)],
                                  "name string, rid long")
    keyed = left.withColumn("_k", integer_key("k"))
    for how in ["inner", "left", "right", "full", "left_semi", "left_anti"]:
        ours = join_on_integer_text(left, right, "k", "rid", how)
        theirs = keyed.join(right, keyed["_k"] == right["rid"], how).drop("_k")
        assert sorted(map(tuple, ours.collect()), key=str) == \
            sorted(map(tuple, theirs.collect()), key=str), how


def test_capitalize_words_cases(spark):
    # names made up for the test
    names = ["van mcRae", "a  b", "", None, " lead", "ßa", "x\ty"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(capitalize_words("n")).collect()]
    assert got == ["Van McRae ", "A  B ", " ", None, " Lead ", "SSa ", "X\ty "]
    assert df.select(uppercase("n")).first()[0] == "VAN MCRAE"


def test_normalize_name():
    assert normalize_name("  Mary\tANN  smith ") == "mary ann smith"
    assert normalize_name(" \t ") == ""


def _window_reference(df, kind):
    w = Window.partitionBy("p").orderBy(F.col("v").asc_nulls_first())
    return {"rank": F.rank(), "dense_rank": F.dense_rank(), "cume_dist": F.cume_dist()}[kind].over(w)


@pytest.mark.parametrize("parts", [1, 3])
def test_rankings_match_window_functions(spark, parts):
    rnd = random.Random(parts)
    rows = [(rnd.choice(["x", "y", None]), rnd.choice([1, 2, 2, 3, None])) for _ in range(300)]
    df = spark.createDataFrame(rows, "p string, v int").repartition(parts)
    for kind, op in [("rank", with_rank), ("dense_rank", with_dense_rank),
                     ("cume_dist", with_cume_dist)]:
        ours = op(df, ["p"], "v", kind).groupBy("p", "v", kind).count()
        ref = df.withColumn(kind, _window_reference(df, kind)).groupBy("p", "v", kind).count()
        assert sorted(map(tuple, ours.collect()), key=str) == \
            sorted(map(tuple, ref.collect()), key=str), kind
    means = with_partition_mean(df, ["p"], "v", "m").groupBy("p", "m").count()
    ref = df.withColumn("m", F.avg("v").over(Window.partitionBy("p"))).groupBy("p", "m").count()
    assert sorted(map(tuple, means.collect()), key=str) == sorted(map(tuple, ref.collect()), key=str)


def test_row_number_and_ntile_over_many_ranges(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["x", "y"]), rnd.choice([1, 2, None])) for _ in range(200)]
    df = spark.createDataFrame(rows, "p string, v int")
    numbered = with_row_number(df, ["p"], "v", ranges=7).collect()
    for p in ["x", "y"]:
        part = sorted((r.row_number, r.v) for r in numbered if r.p == p)
        assert [n for n, _ in part] == list(range(1, len(part) + 1))
        assert [(v is not None, v or 0) for _, v in part] == \
            sorted((v is not None, v or 0) for _, v in part)
    tiles = with_ntile(df, ["p"], "v", 3, ranges=5).collect()
    ref = df.withColumn("t", F.ntile(3).over(Window.partitionBy("p").orderBy("v")))
    ours = sorted((r.p, r.ntile) for r in tiles)
    assert ours == sorted((r.p, r.t) for r in ref.collect())


def test_top_ranked_keeps_ties_and_skips_nulls(spark):
    rows = [("a", 5), ("a", 5), ("a", 4), ("a", 3), ("a", 3), ("a", 1), ("a", None), ("b", None)]
    df = spark.createDataFrame(rows, "p string, v int")
    got = sorted((r.v, r["rank"]) for r in top_ranked(df, ["p"], "v", 3).collect())
    assert got == [(4, 3), (5, 1), (5, 1)]


def test_sorted_values_keep_repeats_and_empty_groups(spark):
    rows = [("a", 3), ("a", 1), ("a", 3), ("b", None), (None, 2)]
    df = spark.createDataFrame(rows, "g string, v long")
    lists = {r.g: r.vals for r in sorted_values(df, ["g"], "v", "vals").collect()}
    sets = {r.g: r.vals for r in sorted_values(df, ["g"], "v", "vals", distinct=True).collect()}
    assert lists == {"a": [1, 3, 3], "b": [], None: [2]}
    assert sets == {"a": [1, 3], "b": [], None: [2]}


def _walk(parents, node):
    seen, depth = {node}, 0
    while True:
        p = parents[node]
        if p == -1:
            return depth, node
        if p is None or p not in parents or p in seen:
            return None, None
        seen.add(p)
        node, depth = p, depth + 1


def test_chain_to_top_matches_a_walk(spark):
    rnd = random.Random(11)
    parents = {1: -1, 2: 1, 3: 2, 4: 3, 5: None, 6: 99, 7: 8, 8: 7, 9: 7, 10: -1}
    for n in range(11, 120):
        parents[n] = rnd.choice([rnd.randrange(1, n), -1, None]) if n % 17 else n
    df = spark.createDataFrame(list(parents.items()), "id long, parent long")
    got = {r.id: (r.depth, r.top) for r in chain_to_top(df, "id", "parent").collect()}
    assert got == {n: _walk(parents, n) for n in parents}


def test_normalize_column_names_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, `a_b` int")
    with pytest.raises(ValueError):
        normalize_column_names(df)
    spaced = spark.createDataFrame([(1,)], "` a b ` int")
    assert normalize_column_names(spaced).columns == ["_a_b_"]
    dotted = spark.createDataFrame([(1, 2)], "`CHQ.NO.` int, `.` int")
    assert select_columns(dotted, ["CHQ.NO."]).columns == ["CHQ.NO."]
