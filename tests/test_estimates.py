"""Check that sketches and samples stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from ridetally.audits.duckdb_sql import EXACT_FEED_COVERAGE
from ridetally.audits.queries import approx_feed_coverage
from ridetally.dashboard.queries import approx_variability, sample_rows_per_mode
from ridetally.operators.sampling import sample_per_group
from ridetally.sources.tables import read_facts
from tests.support import collect_sorted_rows, run_sql


def test_approx_quartiles_are_within_half_percent_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for fact in run_sql(
        "FROM daily_ridership WHERE ridership NOTNULL", data_dir
    ).to_pylist():
        for period in (str(fact["year"]), "all"):
            groups[fact["transport_type"], period].append(float(fact["ridership"]))

    result = approx_variability(spark, data_dir).collect()
    assert sorted((row.transport_type, row.period) for row in result) == sorted(groups)
    for row in result:
        values = sorted(groups[row.transport_type, row.period])
        n = len(values)
        assert row.value_count == n
        assert (float(row.min_ridership), float(row.max_ridership)) == (
            values[0],
            values[-1],
        )
        assert values[0] <= row.q1 <= row.median <= row.q3 <= values[-1]
        for p, estimate in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
            assert bisect_left(values, estimate) <= (p + 0.005) * n + 1
            assert bisect_right(values, estimate) >= (p - 0.005) * n - 1


def test_approx_coverage_is_within_five_percent(spark, data_dir):
    exact_rows = collect_sorted_rows(run_sql(EXACT_FEED_COVERAGE, data_dir))
    for approx_row, exact_row in zip(
        collect_sorted_rows(approx_feed_coverage(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3]
        for estimate, exact in zip(approx_row[3:], exact_row[3:]):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_sample_has_exact_size_and_matches_group_distribution(spark, data_dir):
    groups = defaultdict(dict)
    samples = defaultdict(list)
    for fact in run_sql("FROM daily_ridership", data_dir).to_pylist():
        groups[fact["transport_type"], fact["year"]][fact["id"]] = fact
    for fact in sample_rows_per_mode(spark, data_dir).toArrow().to_pylist():
        samples[fact["transport_type"], fact["year"]].append(fact)

    assert samples.keys() == groups.keys()
    for key, sample in samples.items():
        group = groups[key]
        assert (
            len({fact["id"] for fact in sample}) == len(sample) == min(500, len(group))
        )
        assert all(
            fact == {**group[fact["id"]], "group_rows": len(group)} for fact in sample
        )
        for column in ("date", "site_id"):
            sample_values, group_values = (
                sorted(f[column] for f in facts) for facts in (sample, group.values())
            )
            for value in set(group_values):
                cdf_values = [
                    bisect_right(values, value) / len(values)
                    for values in (sample_values, group_values)
                ]
                assert abs(cdf_values[0] - cdf_values[1]) <= 0.12


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_dir):
    def sample_ids(df, seed):
        return collect_sorted_rows(
            sample_per_group(df, ["transport_type"], "id", 20, seed), "id"
        )

    facts_df = read_facts(spark, awkward_dir)
    assert (
        sample_ids(facts_df, 1)
        == sample_ids(facts_df.repartition(5), 1)
        != sample_ids(facts_df, 2)
    )
