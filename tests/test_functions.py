import csv
import datetime
import io
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, to_date, transform

from tests.by_hand import values as by_hand
from tests.support import rows
from touchline.functions import football
from touchline.functions.delimited import csv_fields, split_csv_records
from touchline.functions.names import normalize_name
from touchline.functions.poisson import outcome_probabilities
from touchline.functions.values import parse_value, parse_percent, trim_whitespace
from touchline.operators.combine import create_small_dataframe
from touchline.schemas import DATE, FLAG, ID, INT, MONEY, XG

EDGE_CASE_VALUES = [
    *"0 -0 007 12.0 12.00 12.5 12,500 +1 1e3 .5 5. - 0x1F ١٢ 2147483647 2147483648 -2147483648".split(),
    *"9223372036854775807 9223372036854775808 99.994 99.995 -0.005 1.005 Infinity".split(),
    *"2024-02-29 2023-02-29 2023-2-1 2023 0000-01-01 0001-01-01 1582-10-10 2023-01-01T10 TRUE fAlSe yes t".split(),
    *(
        "",
        " ",
        " 12 ",
        " 12.0 ",
        "\t12",
        "12\n",
        " true ",
        " 2023-01-01 ",
        "1" * 60,
        "0." + "9" * 60,
        "0" * 60 + "1",
        None,
    ),
]


def evaluate_expression(spark, expression, inputs):
    return [
        value
        for (value,) in rows(
            create_small_dataframe(spark, zip(inputs), "text string").select(expression)
        )
    ]


@pytest.mark.parametrize("data_type", [INT, ID, XG, MONEY, DATE, FLAG], ids=str)
def test_parse_value_accepts_only_well_formed_in_range_values(spark, data_type):
    expected = [by_hand.read(text, data_type) for text in EDGE_CASE_VALUES]
    assert (
        evaluate_expression(spark, parse_value("text", data_type), EDGE_CASE_VALUES)
        == expected
    )


def test_parse_percent_and_trim_whitespace(spark):
    assert evaluate_expression(
        spark, parse_percent("text"), ["57%", "57.5 %", "%", "n/a", "1000%"]
    ) == [57, 57.5, None, None, None]
    assert evaluate_expression(
        spark, trim_whitespace(col("text")), ["\n\xa0a \xa0b  ", " "]
    ) == ["a \xa0b", ""]


def test_added_time_affects_minute_but_not_half(spark):
    expected_by_clock = {
        "45": (45, 1),
        "46": (46, 2),
        "45+2": (47, 1),
        " 90+4 ": (94, 2),
        "105+1": (106, 2),
    }
    expected_by_clock |= dict.fromkeys(
        [None, "", "abc", "45+", "+2", "45+1+1", "45 + 2", "1000", "12.0", "-3"],
        (None, None),
    )
    minute_and_half = array(
        football.clock_minute(col("text")), football.clock_half(col("text"))
    )
    assert list(
        map(tuple, evaluate_expression(spark, minute_and_half, expected_by_clock))
    ) == list(expected_by_clock.values())


def test_season_starts_in_july(spark):
    dates = ["2023-06-30", "2023-07-01", "2023-12-31", "2024-02-29"]
    assert evaluate_expression(spark, football.season(to_date("text")), dates) == [
        2022,
        2023,
        2023,
        2023,
    ]


def test_age_for_leap_day_birthday_does_not_increment_on_february_28(spark):
    age_col = football.age(lit(datetime.date(2000, 2, 29)), col("text"))
    assert evaluate_expression(
        spark, age_col, ["2023-02-28", "2023-03-01", "2024-02-29"]
    ) == [22, 23, 24]


def test_normalize_name_changes_only_case_accents_and_whitespace(spark):
    names = [
        "  JOSÉ \xa0 Nuñez\n",
        "José Nunez",
        "İlkay",
        "Søren",
        "ΟΔΥΣΣΕΎΣ",
        "Йордан",
        "손흥민",
        " ",
    ]
    assert evaluate_expression(spark, normalize_name(col("text")), [*names, None]) == [
        *map(by_hand.fold, names),
        None,
    ]


@settings(max_examples=8)
@given(
    st.lists(
        st.lists(
            st.lists(st.text('a, "\r\n\\é', max_size=5), min_size=1, max_size=4),
            max_size=4,
        ),
        min_size=20,
    ),
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_parsing_round_trips_csv_writer_output(
    spark, files, line_terminator, quoting
):
    def serialize_csv(records):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
            records
        )
        return buffer.getvalue()

    assert (
        evaluate_expression(
            spark,
            transform(split_csv_records(col("text")), csv_fields),
            map(serialize_csv, files),
        )
        == files
    )


def test_unbalanced_quotes_and_long_fields_preserve_record_boundaries(spark):
    long_text = 'x"",\n' * 100_000
    contents = [
        '\N{BOM}"a",b\r\n\r\n5\'11",1\n6\'1",2\n\n',
        'a\n"open,1\nb',
        f'"{long_text}",1',
    ]
    assert evaluate_expression(
        spark, transform(split_csv_records(col("text")), csv_fields), contents
    ) == [
        [["a", "b"], ["5'11\"", "1"], ["6'1\"", "2"]],
        [["a"], ['"open', "1"], ["b"]],
        [[long_text.replace('""', '"'), "1"]],
    ]


def test_poisson_outcome_probabilities_match_direct_summation(spark):
    means = [
        (0.0, 0.0),
        (0.0, 1.5),
        (1.5, 0.0),
        (0.01, 0.02),
        (1.3, 2.1),
        (19.0, 23.0),
        (0.5, 300.0),
        (40.0, 3.0),
        (800.0, 790.0),
    ]

    def poisson_pmf(mean):
        return [
            (
                math.exp(n * math.log(mean) - mean - math.lgamma(n + 1))
                if mean
                else float(n == 0)
            )
            for n in range(1400)
        ]

    probabilities_df = create_small_dataframe(
        spark, means, "own double, other double"
    ).select(outcome_probabilities(col("own"), col("other")))
    for mean_pair, (actual,) in zip(means, rows(probabilities_df)):
        club_pmf, opponent_pmf = map(poisson_pmf, mean_pair)
        assert actual["win"] == pytest.approx(
            sum(p * sum(opponent_pmf[:n]) for n, p in enumerate(club_pmf)), abs=1e-10
        )
        assert actual["draw"] == pytest.approx(
            sum(p * q for p, q in zip(club_pmf, opponent_pmf)), abs=1e-10
        )


def test_win_probability_is_one_for_extreme_mean_difference(spark):
    [(actual,)] = rows(
        spark.range(1).select(outcome_probabilities(lit(1e12), lit(2.0)))
    )
    assert actual == pytest.approx({"win": 1, "draw": 0}, abs=1e-12)
