from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from recruitflow.functions.numbers import ratio_half_up


def half_up(num, den):
    """num / den rounded half up (away from zero) to 2 places, computed exactly."""
    q = Fraction(num, den)
    hundredths = (Fraction(abs(q.numerator) * 100, q.denominator) + Fraction(1, 2)).__floor__()
    return (1 if q >= 0 else -1) * hundredths / 100


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-10 ** 9, 10 ** 9), st.integers(1, 10 ** 6)), min_size=1, max_size=200))
def test_ratio_rounds_half_up_exactly(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up("n", "d")).collect()]
    assert got == [half_up(n, d) for n, d in pairs]


def test_ratio_ties_and_zero_denominator(spark):
    df = spark.createDataFrame([(23, 40), (1, 8), (2, 6), (5, 0), (0, 3)], "n long, d long")
    assert [r[0] for r in df.select(ratio_half_up("n", "d")).collect()] == [0.58, 0.13, 0.33, None, 0.0]
