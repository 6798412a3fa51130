import pytest

from courtcast.functions import double, quoted, text
from courtcast.functions.pair_ids import format_pair_id, is_valid_pair_id
from courtcast.functions.probability import (
    clip_probability,
    elo_win_probability,
    seed_win_probability,
)
from courtcast.functions.seeds import (
    play_in_letter,
    region_name,
    seed_number,
    seed_region,
)
from courtcast.seasons import SeasonSplit


@pytest.fixture
def evaluate(spark):
    return lambda *expressions: tuple(
        spark.sql(f"SELECT {', '.join(expressions)}").first()
    )


@pytest.mark.parametrize(
    ("berth", "parts"),
    [
        ("W01", ("W", 1, None)),
        ("Z16b", ("Z", 16, "b")),
        *(
            (invalid_seed, (None, None, None))
            for invalid_seed in ["w01", "W17", "W1", "W01c", " W01", "W01\n", ""]
        ),
    ],
)
def test_parses_seed_components(evaluate, berth, parts):
    berth = text(berth)
    assert (
        evaluate(seed_region(berth), seed_number(berth), play_in_letter(berth)) == parts
    )


def test_region_names_can_be_overridden(evaluate):
    name_exprs = (
        region_name("'X'"),
        region_name("'X'", {"X": "King's"}),
        region_name("NULL"),
    )
    assert evaluate(*name_exprs) == ("East", "King's", "Unknown")


def test_formatted_pair_ids_are_valid_and_order_teams_numerically(evaluate):
    pair_id = format_pair_id("2026", "10", "9")
    assert evaluate(pair_id, is_valid_pair_id(pair_id)) == ("2026_9_10", True)


def test_clip_probability_preserves_null(evaluate):
    clipped_exprs = (
        clip_probability("0D"),
        clip_probability("1D", 1e-6),
        clip_probability("0.3D"),
        clip_probability("double(NULL)"),
    )
    assert evaluate(*clipped_exprs) == (0.001, 0.999999, 0.3, None)


def test_seed_and_elo_win_probabilities(evaluate):
    assert evaluate(seed_win_probability("1", "16"))[0] == pytest.approx(
        0.904651, abs=1e-6
    )
    assert evaluate(
        seed_win_probability("5", "5"), elo_win_probability("1400", "1500", "100")
    ) == (0.5, 0.5)
    assert evaluate(elo_win_probability("1900", "1500"))[0] == pytest.approx(10 / 11)


def test_sql_literals_and_identifiers_round_trip(spark):
    special_chars = "it's a \\ `name`"
    df = spark.sql(
        f"SELECT {text(special_chars)} AS {quoted(special_chars)}, {double(-1 / 3e20)} AS x"
    )
    assert df.first().asDict() == {special_chars: special_chars, "x": -1 / 3e20}


def test_training_seasons_cannot_overlap_holdout_season():
    with pytest.raises(ValueError):
        SeasonSplit(last_training=2025)
