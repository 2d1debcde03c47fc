"""Light-curve assembly: tag detections with their family and fold them into arrays.

Each family becomes one row of aligned arrays.  All measurements of a row are
collected as one array of structs and sorted once, then split into one array
per field, so the arrays always have the same length and order and null
values stay in their slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skycurves.functions import ids, sky

# Arrays of a light curve, as (output name, detection column), after the sort keys.
CURVE_FIELDS = [
    ("programid", "programid"), ("filterid", "filterid"), ("mag", "mag"), ("magerr", "magerr"),
    ("psfmag", "psfmag"), ("psfmagerr", "psfmagerr"), ("psfflux", "psfflux"),
    ("psffluxerr", "psffluxerr"), ("chi", "chi"), ("catflags", "catflags"), ("sharp", "sharp"),
    ("xpos", "xpos"), ("ypos", "ypos"),
]
CURVE_COLUMNS = ["matchid", "ra", "dec", "nobs_avail", "combined_matchids", "mjd"] + [n for n, _ in CURVE_FIELDS]

# Per-band arrays of the reference-catalog light curves, in output order.
BAND_CURVE_FIELDS = [
    "mjd", "mag", "magerr", "psfflux", "psffluxerr", "catflags", "expid", "rcID", "fieldID", "xpos", "ypos",
]
OBJECT_STATS_COLUMNS = [
    "ps1_objid", "zone", "ra", "dec", "ra_stddev", "dec_stddev",
    "mean_mag_g", "mean_mag_r", "mean_mag_i", "nobs_g", "nobs_r", "nobs_i",
    "ps1_gMeanPSFMag", "ps1_rMeanPSFMag", "ps1_iMeanPSFMag",
]
BAND_CURVE_COLUMNS = ["ra_detections", "dec_detections"] + [
    f"{f}_{b}" for b in ids.BANDS.values() for f in BAND_CURVE_FIELDS
]


def long_from_band_wide(bw: DataFrame) -> DataFrame:
    """Long form of band-wide detections: each row's own band's values, unsuffixed."""
    own = ["mjd", "programid", "mag", "magerr", "psfflux", "psffluxerr", "chi", "catflags", "sharp", "xpos", "ypos"]
    return bw.select(
        "matchid", "filterid", "ra", "dec", "expid", "psfmag", "psfmagerr",
        *[own_band_value(c).alias(c) for c in own],
    )


# A source with more detections than this is a hot join key; its detections
# are spread over HOT_SPLIT join keys.
HOT_SOURCE_ROWS = 1 << 20
HOT_SPLIT = 64


def tag(
    detections: DataFrame, pairs: DataFrame, counts: DataFrame | None = None,
    hot_rows: int = HOT_SOURCE_ROWS, split: int = HOT_SPLIT,
) -> DataFrame:
    """Detections whose ``matchid`` is a pair's ``id2``, tagged with that ``id1``.

    An inner equi-join: a detection is repeated once per pair naming its
    source, and untagged detections are dropped.

    ``counts`` (``matchid, nrec``, one row per source) gives each source's
    number of detections.  Sources above ``hot_rows`` are hot keys: their
    detections get one of ``split`` salts from a hash of the row, and their
    pairs are copied once per salt, so no single task joins all rows of a deep
    field's source.  The hot set holds at most ``detections / hot_rows`` ids,
    which bounds its broadcast.  The hash is of the row's own values, so a
    retried task puts every row in the same place again.
    """
    p = pairs.select(F.col("id1").alias("_family"), F.col("id2").alias("matchid"))
    if counts is None:
        return detections.join(p, "matchid", "inner")
    hot = F.broadcast(counts.where(F.col("nrec") > hot_rows).select("matchid", F.lit(True).alias("_hot")))
    row_hash = F.xxhash64(*[F.col(c) for c in detections.columns])
    salted = detections.join(hot, "matchid", "left").select(
        *detections.columns,
        F.when(F.col("_hot"), F.pmod(row_hash, F.lit(split))).otherwise(F.lit(0)).alias("_salt"),
    )
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0).cast("bigint"), F.lit(split - 1).cast("bigint")))
    copied = p.join(hot, "matchid", "left").select(
        "_family", "matchid", F.explode(F.coalesce(copies, F.array(F.lit(0).cast("bigint")))).alias("_salt")
    )
    return salted.join(copied, ["matchid", "_salt"], "inner").select(*detections.columns, "_family")


def assemble(tagged: DataFrame, family: str = "_family", ra_mean=None) -> DataFrame:
    """One row per family: mean position, count and time-ordered aligned arrays.

    ``ra_mean`` optionally replaces the plain RA mean (a seam-safe mean is a
    column computed per detection, see :func:`seam_safe_ra`).
    """
    obs = F.struct(
        F.col("mjd").alias("mjd"), F.col("matchid").alias("combined_matchids"),
        *[F.col(src).alias(name) for name, src in CURVE_FIELDS],
    )
    ra_agg = F.avg("ra") if ra_mean is None else ra_mean
    grouped = tagged.groupBy(F.col(family).alias("matchid")).agg(
        ra_agg.alias("ra"), F.avg("dec").alias("dec"), F.count(F.lit(1)).alias("nobs_avail"),
        F.sort_array(F.collect_list(obs)).alias("_obs"),
    )
    return grouped.select(
        "matchid", "ra", "dec", "nobs_avail",
        F.col("_obs.combined_matchids").alias("combined_matchids"), F.col("_obs.mjd").alias("mjd"),
        *[F.col(f"_obs.{name}").alias(name) for name, _ in CURVE_FIELDS],
    )


# Arrays of a light curve, in the order in which its observations are sorted.
CURVE_ARRAYS = ["mjd", "combined_matchids"] + [n for n, _ in CURVE_FIELDS]
# What a mean position is made of, so that light curves can be merged.
POSITION_SUMS = ["ra_sum", "ra_n", "dec_sum", "dec_n"]


def source_pieces(detections: DataFrame) -> DataFrame:
    """One piece of a light curve per source: sums of its positions and its observations, unsorted.

    Plain arrays per field take much less room than rows or arrays of structs when the pieces are shuffled.
    """
    obs = F.struct(F.col("mjd").alias("mjd"), *[F.col(src).alias(name) for name, src in CURVE_FIELDS])
    grouped = detections.groupBy("matchid").agg(
        F.sum("ra").alias("ra_sum"), F.count("ra").alias("ra_n"),
        F.sum("dec").alias("dec_sum"), F.count("dec").alias("dec_n"), F.collect_list(obs).alias("_obs"),
    )
    return grouped.select(
        "matchid", *POSITION_SUMS, F.array_repeat("matchid", F.size("_obs")).alias("combined_matchids"),
        *[F.col(f"_obs.{name}").alias(name) for name in CURVE_ARRAYS if name != "combined_matchids"],
    )


def merge_pieces(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Light curves from their pieces: the rows of :func:`assemble`, with ``keys`` and the position sums.

    ``keys`` end with ``matchid``, the family.  A merged light curve is again a piece of a later one.
    """
    grouped = pieces.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in POSITION_SUMS],
        F.sort_array(F.flatten(F.collect_list(F.arrays_zip(*CURVE_ARRAYS)))).alias("_obs"),
    )
    return grouped.select(
        *keys, F.try_divide("ra_sum", "ra_n").alias("ra"), F.try_divide("dec_sum", "dec_n").alias("dec"),
        F.size("_obs").cast("bigint").alias("nobs_avail"), *[F.col(f"_obs.{name}").alias(name) for name in CURVE_ARRAYS],
        *POSITION_SUMS,
    )


def seam_safe_ra(ref: str = "_ra0") -> F.Column:
    """Aggregate: ``(r0 + mean(wrapped offset from r0)) mod 360`` with r0 constant per group."""
    return F.pmod(F.first(F.col(ref)) + F.avg(sky.wrapped_offset("ra", ref)), F.lit(360.0))


def own_band_value(c: str) -> F.Column:
    out = None
    for num, b in ids.BANDS.items():
        cond = F.col("filterid") == num
        out = F.when(cond, F.col(f"{c}_{b}")) if out is None else out.when(cond, F.col(f"{c}_{b}"))
    return out


def _band_is(num: int):
    def pred(x):
        return x["_b"] == num
    return pred


def _field(name: str):
    def get(x):
        return x[name]
    return get


def object_light_curves(kept: DataFrame, obj: str = "objID", group_extra: list[str] | None = None) -> DataFrame:
    """Per reference object: position statistics, per-band means and counts, and band arrays.

    ``kept`` holds merged band-wide detections with their object's ``zone``,
    ``objID`` and reference magnitudes.  Returns the columns of
    :data:`OBJECT_STATS_COLUMNS` followed by :data:`BAND_CURVE_COLUMNS`.
    """
    det = F.struct(
        own_band_value("mjd").alias("_t"), F.col("matchid").alias("_id"), F.col("expid").alias("_e"),
        F.col("ra").alias("ra"), F.col("dec").alias("dec"), F.col("filterid").alias("_b"),
        *[F.col(f"{f}_{b}").alias(f"{f}_{b}") for b in ids.BANDS.values() for f in BAND_CURVE_FIELDS],
    )
    aggs = [
        F.avg("ra").alias("ra"), F.avg("dec").alias("dec"),
        F.stddev_samp("ra").alias("ra_stddev"), F.stddev_samp("dec").alias("dec_stddev"),
        *[F.avg(f"mag_{b}").cast("double").alias(f"mean_mag_{b}") for b in ids.BANDS.values()],
        *[F.count(f"expid_{b}").alias(f"nobs_{b}") for b in ids.BANDS.values()],
        *[F.first(f"{b}MeanPSFMag").alias(f"ps1_{b}MeanPSFMag") for b in ids.BANDS.values()],
        F.sort_array(F.collect_list(det)).alias("_d"),
    ]
    extra = group_extra or []
    g = kept.groupBy(*extra, "zone", F.col(obj).alias("ps1_objid")).agg(*aggs)
    arrays = [F.col("_d.ra").alias("ra_detections"), F.col("_d.dec").alias("dec_detections")]
    for num, b in ids.BANDS.items():
        in_band = F.filter(F.col("_d"), _band_is(num))
        arrays += [F.transform(in_band, _field(f"{f}_{b}")).alias(f"{f}_{b}") for f in BAND_CURVE_FIELDS]
    return g.select(*extra, *OBJECT_STATS_COLUMNS, *arrays)


def band_summary(curves: DataFrame) -> DataFrame:
    """Per light curve and band: observations, usable magnitudes, mean magnitude, sources."""
    elems = curves.select(
        "matchid", F.explode(F.arrays_zip("filterid", "mag", "combined_matchids")).alias("e")
    )
    return elems.groupBy("matchid", F.col("e.filterid").alias("filterid")).agg(
        F.count(F.lit(1)).alias("nobs"),
        F.count("e.mag").alias("n_mag"),
        F.avg("e.mag").alias("mean_mag"),
        F.countDistinct("e.combined_matchids").alias("n_sources"),
    )


def band_summary_tagged(tagged: DataFrame, family: str = "_family") -> DataFrame:
    """:func:`band_summary` straight from tagged detections, without building arrays.

    All four figures combine map-side, so a family with very many detections
    costs no more than its share of the scan.
    """
    return tagged.groupBy(F.col(family).alias("_f"), "filterid").agg(
        F.count(F.lit(1)).alias("nobs"),
        F.count("mag").alias("n_mag"),
        F.avg("mag").alias("mean_mag"),
        F.countDistinct("matchid").alias("n_sources"),
    ).withColumnRenamed("_f", "matchid")


def curve_sizes(tagged: DataFrame, family: str = "_family") -> DataFrame:
    """Per family: observations, distinct sources and MJD span, as the light curve would hold them."""
    return tagged.groupBy(F.col(family).alias("_f")).agg(
        F.count(F.lit(1)).alias("nobs_avail"),
        F.countDistinct("matchid").alias("n_sources"),
        (F.max("mjd") - F.min("mjd")).alias("mjd_span"),
    ).withColumnRenamed("_f", "matchid")


def largest(curves: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` light curves with the most observations (ties to the smaller id), ranked."""
    sizes = curves.select(
        "matchid", "nobs_avail",
        F.size(F.array_distinct("combined_matchids")).cast("bigint").alias("n_sources"),
        (F.array_max("mjd") - F.array_min("mjd")).alias("mjd_span"),
    )
    return top_by_size(sizes, k)


def top_by_size(sizes: DataFrame, k: int = 20) -> DataFrame:
    """Rank the ``k`` rows of ``matchid, nobs_avail, n_sources, mjd_span`` with the most observations.

    ``orderBy().limit()`` plans a per-partition top-k, so only ``k`` rows per
    partition reach the final ranking.
    """
    top = sizes.orderBy(F.col("nobs_avail").desc(), F.col("matchid").asc()).limit(k)
    w = Window.orderBy(F.col("nobs_avail").desc(), F.col("matchid").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "matchid", F.col("nobs_avail").cast("bigint"),
        F.col("n_sources").cast("bigint"), "mjd_span",
    )
