import pytest
from pyspark.sql.functions import count, desc, lit, spark_partition_id

from tabwright.operators import lookup
from tabwright.operators.binning import (
    DuplicateEdgesError,
    QuantileBins,
    target_rates_by_bin,
)
from tabwright.operators.labels import LabelEncoder, Vocabulary, binary_columns
from tabwright.operators.one_hot import OneHotEncoder, low_cardinality_columns
from tabwright.operators.outliers import Fences
from tabwright.operators.ranking import with_rank, with_running_total
from tabwright.operators.rare_levels import RareMerger
from tabwright.operators.scaling import MinMaxScaler
from tabwright.operators.steps import Preparation
from tabwright.session import default_settings
from tests.support import NAN, assert_rows_equal, table

# Sorted by code point. Some labels would break generated SQL if left unescaped.
EDGE_CASE_LABELS = [
    "",
    " ",
    "${a}",
    "10",
    "9",
    "Yes",
    "a'b",
    "a\\",
    "n`o",
    "é",
    "\uffff",
    "𠮷",
]
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_text_df(spark, values):
    return table(spark, enumerate(values), "id int, `t.x` string")


def numbers(spark, values):
    return table(spark, enumerate(values), "id int, x double")


def test_label_encoder_uses_code_point_order_and_round_trips(spark):
    encoder = LabelEncoder.fit(make_text_df(spark, EDGE_CASE_LABELS[::-1]), ["t.x"])
    encoded_df = encoder.transform(
        make_text_df(spark, [*EDGE_CASE_LABELS, None, "unseen"])
    )
    assert_rows_equal(encoded_df, enumerate([*range(len(EDGE_CASE_LABELS) + 1), None]))
    assert_rows_equal(
        encoder.inverse_transform(encoded_df),
        enumerate([*EDGE_CASE_LABELS, None, None]),
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "rows_per_salt"), [(10**6, 10), (0, 10**6), (0, 10)]
)
def test_vocabulary_results_match_for_broadcast_shuffle_and_salted_joins(
    spark, monkeypatch, broadcast_bytes, rows_per_salt
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", rows_per_salt)
    known_labels = [*EDGE_CASE_LABELS, None]
    values = EDGE_CASE_LABELS + ["Yes", None] * 100
    vocabulary = Vocabulary.fit(make_text_df(spark, values), "t.x")
    encoded_df = vocabulary.encode(
        make_text_df(spark, [*values, "unseen"]), "t.x", "code", spread_by="id"
    )
    decoded_df = vocabulary.decode(
        encoded_df.drop("t.x"), "code", "again", spread_by="id"
    )
    expected = [(i, known_labels.index(value), value) for i, value in enumerate(values)]
    assert_rows_equal(decoded_df, [*expected, (len(values), None, None)])


def test_salting_splits_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 100)
    df = spark.range(9000).selectExpr("id", "IF(id < 6000, 'hot', string(id)) AS label")
    with default_settings(
        spark, NO_COALESCE_SETTINGS | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        encoded_df = Vocabulary.fit(df, "label").encode(
            df, "label", "code", spread_by="id"
        )
        partition_sizes = (
            encoded_df.groupBy(spark_partition_id()).agg(count("code")).collect()
        )
    assert sum(size for _, size in partition_sizes) == 9000
    assert max(size for _, size in partition_sizes) < 2500


def test_decode_distributes_null_codes_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 100)
    vocabulary = Vocabulary.fit(
        spark.range(3000).selectExpr("string(id) AS label"), "label"
    )
    df = spark.range(9000).selectExpr("id", "IF(id < 3000, id, NULL) AS code")
    with default_settings(spark, NO_COALESCE_SETTINGS):
        decoded_df = vocabulary.decode(df, "code", "label", spread_by="id")
        counts_df = decoded_df.groupBy(spark_partition_id()).agg(
            count("*"), count("label")
        )
        _, row_counts, label_counts = zip(*counts_df.collect())
    assert (sum(row_counts), sum(label_counts)) == (9000, 3000)
    assert max(row_counts) < 2 * 9000 / 8


def test_ranks_and_running_totals_continue_across_partitions(spark):
    df = spark.range(1000).repartition(5)
    with default_settings(spark, NO_COALESCE_SETTINGS):
        ranked_df = with_rank(df, [desc("id")], "rank", start=1)
        totals_df = with_running_total(df, ["id"], "id", "total")
    assert_rows_equal(ranked_df, [(i, 1000 - i) for i in range(1000)])
    assert_rows_equal(totals_df, [(i, i * (i + 1) // 2) for i in range(1000)])
    assert_rows_equal(with_rank(df.limit(0), ["id"], "rank"), [])


def test_boolean_columns_are_detected_as_binary_and_round_trip(spark):
    rows = [(0, False, True), (1, True, True), (2, None, None)]
    df = table(spark, rows, "id int, flag boolean, constant boolean")
    encoder = LabelEncoder.fit(df, binary_columns(df))
    assert_rows_equal(encoder.transform(df), [(0, 0, True), (1, 1, True), (2, 2, None)])
    assert_rows_equal(encoder.inverse_transform(encoder.transform(df)), rows)


def test_column_with_rare_third_value_is_not_binary(spark):
    rows = [
        ("YN"[i % 2] if i else None, "YN"[i % 2] if i else "y", i % 2)
        for i in range(500)
    ]
    df = table(spark, rows, "two string, three string, flag int")
    assert binary_columns(df) == ["two"]
    assert low_cardinality_columns(df) == ["three"]


def test_one_hot_encodes_first_level_missing_and_unseen_values_as_zeros(spark):
    encoder = OneHotEncoder.fit(numbers(spark, [10, 2, 0.5, NAN]), ["x"])
    encoded_df = encoder.transform(numbers(spark, [0.5, 2, 10, NAN, None, 7]))
    assert encoded_df.columns == ["id", "x_2", "x_10"]
    assert_rows_equal(
        encoded_df, [(0, 0, 0), (1, 1, 0), (2, 0, 1), (3, 0, 0), (4, 0, 0), (5, 0, 0)]
    )


def test_colliding_one_hot_column_names_stay_unique_when_written(spark, out):
    df = make_text_df(spark, ["S", "nan", "s", None]).withColumn("T.X_s", lit(9))
    encoder = OneHotEncoder.fit(df, ["t.x"], drop_first=False, with_missing=True)
    out.write("encoded", encoder.transform(df))
    written_df = out.read("encoded")
    assert written_df.columns[2:] == ["t.x_S__2", "t.x_nan", "t.x_s__3", "t.x_nan__2"]
    assert_rows_equal(
        written_df, [(i, 9, *(int(i == j) for j in range(4))) for i in range(4)]
    )


def test_one_hot_rejects_too_many_levels(spark):
    with pytest.raises(ValueError, match="over 3 levels"):
        OneHotEncoder.fit(make_text_df(spark, "abcd"), ["t.x"], max_levels=3)


def test_rare_merger_keeps_level_at_threshold_and_is_idempotent(spark):
    df = make_text_df(spark, [*"aaaaaabbc", None])
    merger = RareMerger.fit(df, share=0.2)
    merged_df = merger.transform(df)
    assert merger.levels_after("t.x") == ["Rare", "a", "b"]
    assert_rows_equal(merged_df, enumerate([*"aaaaaabb", "Rare", None]))
    assert_rows_equal(
        RareMerger.fit(merged_df, share=0.2).transform(merged_df), merged_df.collect()
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([2, 4, 6, None], [-1, 1, 3, None]),
        ([7, 7], [-1, -1]),
        ([None], [None]),
        ([], []),
    ],
)
def test_min_max_scaler_scales_to_range_and_round_trips(spark, values, expected):
    df = numbers(spark, values)
    scaler = MinMaxScaler.fit(df, ["x"], low=-1, high=3)
    assert_rows_equal(scaler.transform(df), enumerate(expected))
    assert_rows_equal(scaler.inverse_transform(scaler.transform(df)), enumerate(values))


def test_bins_are_right_inclusive(spark):
    df = numbers(spark, [1, 2, 3, 4, 5, NAN])
    numbered_df = QuantileBins.fit(df, "x", "x", 2).transform(df)
    labelled_df = QuantileBins.fit(df, "x", "x", ["L", "H"]).transform(df)
    assert_rows_equal(numbered_df, enumerate([0, 0, 0, 1, 1, None]))
    assert_rows_equal(labelled_df, enumerate([*"LLLHH", None]))
    assert_rows_equal(target_rates_by_bin(df, {}, "id"), [])


def test_rejects_duplicate_bin_edges(spark):
    with pytest.raises(DuplicateEdgesError):
        QuantileBins.fit(numbers(spark, [1, 1, 1, 2]), "x", "bin", 2)


def test_saved_steps_are_restored_exactly_without_refitting(spark, out):
    df = table(
        spark, zip(EDGE_CASE_LABELS, (i / 7 for i in range(99))), "t string, x double"
    )
    steps = [
        Fences.fit(df, ["x"]),
        MinMaxScaler.fit(df, ["x"]),
        OneHotEncoder.fit(df, ["t"]),
    ]
    assert Preparation.fitted_once(out, "state", lambda: steps) == Preparation(steps)
    assert Preparation.fitted_once(out, "state", lambda: []) == Preparation(steps)
