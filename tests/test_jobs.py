"""Every job with reference SQL agrees with DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

import compare
from skycurves.plans import conversion, identities, light_curves, rebuild, upkeep, validation

JOBS = [
    (conversion.convert_matchfiles, conversion.CONVERT_MATCHFILES_SQL),
    (conversion.convert_with_transients, conversion.CONVERT_WITH_TRANSIENTS_SQL),
    (conversion.convert_positions_only, conversion.CONVERT_POSITIONS_ONLY_SQL),
    (conversion.normalize_types, conversion.NORMALIZE_TYPES_SQL),
    (conversion.pending_files, conversion.PENDING_FILES_SQL),
    (conversion.incremental_convert, conversion.INCREMENTAL_CONVERT_SQL),
    (conversion.validate_matchfile_attributes, conversion.VALIDATE_MATCHFILE_ATTRIBUTES_SQL),
    (conversion.check_global_id_range, conversion.CHECK_GLOBAL_ID_RANGE_SQL),
    (conversion.file_ingest_report, conversion.FILE_INGEST_REPORT_SQL),
    (identities.self_match, identities.SELF_MATCH_SQL),
    (identities.families_per_cell, identities.FAMILIES_PER_CELL_SQL),
    (identities.resolve_identities, identities.RESOLVE_IDENTITIES_SQL),
    (identities.families_global, identities.FAMILIES_GLOBAL_SQL),
    (identities.self_match_sphere, identities.SELF_MATCH_SPHERE_SQL),
    (identities.families_sphere, identities.FAMILIES_SPHERE_SQL),
    (identities.cell_vs_global_families, identities.CELL_VS_GLOBAL_FAMILIES_SQL),
    (identities.chain_linked_members, identities.CHAIN_LINKED_MEMBERS_SQL),
    (identities.family_size_distribution, identities.FAMILY_SIZE_DISTRIBUTION_SQL),
    (identities.family_merge_audit, identities.FAMILY_MERGE_AUDIT_SQL),
    (identities.same_file_pairs, identities.SAME_FILE_PAIRS_SQL),
    (identities.cell_occupancy, identities.CELL_OCCUPANCY_SQL),
    (light_curves.build_light_curves, light_curves.BUILD_LIGHT_CURVES_SQL),
    (light_curves.star_light_curves, light_curves.STAR_LIGHT_CURVES_SQL),
    (light_curves.global_light_curves, light_curves.GLOBAL_LIGHT_CURVES_SQL),
    (light_curves.sphere_light_curves, light_curves.SPHERE_LIGHT_CURVES_SQL),
    (light_curves.zoned_light_curves, light_curves.ZONED_LIGHT_CURVES_SQL),
    (light_curves.family_band_summary, light_curves.FAMILY_BAND_SUMMARY_SQL),
    (light_curves.largest_light_curves, light_curves.LARGEST_LIGHT_CURVES_SQL),
    (upkeep.upsert_light_curves, light_curves.BUILD_LIGHT_CURVES_SQL),
    (rebuild.merge_releases, rebuild.MERGE_RELEASES_SQL),
    (rebuild.release_overlap, rebuild.RELEASE_OVERLAP_SQL),
    (rebuild.zoned_variable_catalog, rebuild.ZONED_VARIABLE_CATALOG_SQL),
    (rebuild.crossmatch_all, rebuild.CROSSMATCH_ALL_SQL),
    (rebuild.crossmatch_nearest, rebuild.CROSSMATCH_NEAREST_SQL),
    (rebuild.best_per_exposure, rebuild.BEST_PER_EXPOSURE_SQL),
    (rebuild.exposure_duplicates, rebuild.EXPOSURE_DUPLICATES_SQL),
    (rebuild.object_stats, rebuild.OBJECT_STATS_SQL),
    (rebuild.band_light_curves, rebuild.BAND_LIGHT_CURVES_SQL),
    (rebuild.column_extent, rebuild.COLUMN_EXTENT_SQL),
    (rebuild.rebuild_band_light_curves, rebuild.REBUILD_BAND_LIGHT_CURVES_SQL),
    (rebuild.unmatched_detections, rebuild.UNMATCHED_DETECTIONS_SQL),
    (rebuild.reference_objects_without_detections, rebuild.REFERENCE_OBJECTS_WITHOUT_DETECTIONS_SQL),
    (validation.release_counts, validation.RELEASE_COUNTS_SQL),
    (validation.sky_histogram, validation.SKY_HISTOGRAM_SQL),
    (validation.sky_density_map, validation.SKY_DENSITY_MAP_SQL),
    (validation.variable_recovery_map, validation.VARIABLE_RECOVERY_MAP_SQL),
    (validation.variable_recovery_rate, validation.VARIABLE_RECOVERY_RATE_SQL),
    (validation.variable_star_light_curves, validation.VARIABLE_STAR_LIGHT_CURVES_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_reference_sql(spark, tiny, job, sql):
    df = job(spark, tiny)
    cols = df.columns
    got = compare.spark_bag(df, cols)
    want = compare.duck_bag(compare.duck(tiny), sql, cols)
    assert got == want, compare.column_diff(got, want, cols)


ODD_JOBS = [
    (light_curves.build_light_curves, light_curves.BUILD_LIGHT_CURVES_SQL),
    (rebuild.band_light_curves, rebuild.BAND_LIGHT_CURVES_SQL),
    (conversion.file_ingest_report, conversion.FILE_INGEST_REPORT_SQL),
    (identities.families_global, identities.FAMILIES_GLOBAL_SQL),
]


@pytest.mark.parametrize("job,sql", ODD_JOBS, ids=[j.__name__ for j, _ in ODD_JOBS])
def test_job_on_dirty_tables(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    df = job(spark, odd)
    cols = df.columns
    assert compare.spark_bag(df, cols) == compare.duck_bag(compare.duck(odd), sql, cols)


def test_global_light_curves_tag_every_detection_once(spark, tiny):
    lc = light_curves.global_light_curves(spark, tiny)
    total = lc.agg({"nobs_avail": "sum"}).first()[0]
    n = compare.duck(tiny).sql("SELECT count(*) FROM sourcedata s JOIN matchfiles m USING (path)").fetchall()[0][0]
    assert total == n


def test_approximate_counts_within_bounds(spark, tiny):
    got = {r["zone"]: r["n_sources"] for r in light_curves.approx_sources_per_zone(spark, tiny).collect()}
    want = dict(compare.duck(tiny).sql(
        "WITH l AS (SELECT 10000000000000 + m.fieldID::BIGINT * 1000000000"
        " + (4 * (m.ccdID - 1) + m.quadrantID - 1)::BIGINT * 10000000 + m.filterID::BIGINT * 1000000 + s.matchid AS id,"
        " floor((s.\"dec\" + 90) * 60)::BIGINT AS zone FROM sourcedata s JOIN matchfiles m USING (path))"
        " SELECT zone, count(DISTINCT id) FROM l GROUP BY zone"
    ).fetchall())
    assert set(got) == set(want)
    for z, exact in want.items():
        assert abs(got[z] - exact) <= max(2, 0.05 * exact)


def test_approximate_quantiles_within_rank_bounds(spark, tiny):
    import math

    rows = compare.duck(tiny).sql(
        "SELECT m.filterID, s.mag FROM sourcedata s JOIN matchfiles m USING (path) WHERE isfinite(s.mag)"
    ).fetchall()
    by_band: dict[int, list[float]] = {}
    for b, v in rows:
        by_band.setdefault(b, []).append(v)
    for r in light_curves.approx_magnitude_quantiles(spark, tiny).collect():
        vals = sorted(by_band[r["filterid"]])
        n = len(vals)
        assert r["n"] == n
        for p, q in ((0.05, r["q05"]), (0.5, r["q50"]), (0.95, r["q95"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - q) < 1e-6]
            assert any(abs(k - target) <= 0.01 * n + 1 for k in ranks)


def test_reports_read_only_their_columns(spark, tiny):
    plan = rebuild.column_extent(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    reads = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]
    assert reads and not any("mag" in r or "flux" in r for r in reads)
