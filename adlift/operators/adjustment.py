"""Changes of compared tests with date, site, size and format held equal.

The arms of a test don't run on the same traffic: one may have started earlier, or get more of a
site with high prices. A least-squares fit with one effect for each date, site, size and format
takes that out of the change. The fit needs no row twice and no large test in one task:

1. Rows are added up to cells of equal date, site, size, format and arm.
2. The sites of a test are dealt to parts of about 300,000 rows. Sites are the one dimension without
   a bound. They are taken out within a part, each by itself, which leaves the products of the other
   levels that only have to be added up: one matrix over the test's dates, ad sizes and formats. It
   grows with the calendar and not with the rows.
3. Most tests are a single part, which is solved where it is. Only the matrices of larger tests are
   sent on and added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlift.operators import comparison as cmp
from adlift.operators.breakdowns import eligible_variants
from adlift.operators.moments import MEASURES, finite_measures
from adlift.schemas import MIN_IMPS
from adlift.session import materialize

DIMENSIONS = ("date", "format", "size")  # all but the site
FIT = [*cmp.TEST, "measure"]
ARM = "arm"  # 1 is active
ROWS_IN_PART = 300_000
SITES_AT_ONCE = 5_000
SOLVED = "report_type string, test_key string, measure string, rows long, default_rows long, default_total double, support double, effect double"
PARTS = f"{SOLVED}, names array<string>, counts array<double>, products array<double>"
LEAST_SUPPORT = 0.1  # below it the arms hardly share any traffic
NO_DIRECTION = 1e-9  # eigenvalues up to this are combinations of levels that say nothing new


def level_name(dimension: str) -> Column:
    """Names a level such as ``size=300x250``; the null level is ``size`` alone."""
    return F.concat(F.lit(dimension), F.coalesce(F.concat(F.lit("="), F.col(dimension).cast("string")), F.lit("")))


def traffic_cells(parsed: DataFrame, variants: DataFrame, stats: DataFrame) -> DataFrame:
    """Per test, site, levels and arm: the number ``n_`` and ``total_`` of each measure's values.

    ``parts`` is the number of parts that the test's sites are dealt to, and ``part`` the site's.
    """
    sizes = stats.groupBy(*cmp.TEST).agg(F.ceil(F.sum("n") / ROWS_IN_PART).alias("parts"))
    arm = (F.col("variant_label") == cmp.TREATMENT).cast("int").alias(ARM)
    sums = [f(m).alias(f"{name}_{m}") for m in MEASURES for name, f in (("n", F.count), ("total", F.sum))]
    cells = parsed.join(variants, cmp.VARIANT, "left_semi").groupBy(
        *cmp.TEST, "site", *[level_name(d).alias(d) for d in DIMENSIONS], arm).agg(*sums)
    return cells.join(sizes, cmp.TEST, "left").withColumn("part", F.pmod(F.xxhash64("site"), "parts"))


def level_products(site: np.ndarray, levels: np.ndarray, width: int, arm: np.ndarray, n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Sums over all rows of the products of any two of: levels, arm and value, less what the sites' own effects explain.

    ``levels`` has the places of each cell's levels; arm and value take the last two of ``width`` places.
    """
    entries = [*((at, n) for at in levels), (np.full(len(n), width - 2), n * arm), (np.full(len(n), width - 1), total)]
    upper = np.zeros(width * width)
    for i, (a, _) in enumerate(entries[:-1]):
        for b, product in entries[i + 1:]:
            upper += np.bincount(a * width + b, product * arm if i == len(levels) else product, width * width)
    upper = upper.reshape(width, width)
    products = upper + upper.T + np.diag(sum(np.bincount(at, of, width) for at, of in entries[:-1]))
    for low in range(0, site.max(initial=-1) + 1, SITES_AT_ONCE):
        here = (site >= low) & (site < low + SITES_AT_ONCE)
        row = site[here] - low
        rows = np.bincount(row, n[here])
        sums = sum(np.bincount(row * width + at[here], of[here], len(rows) * width) for at, of in entries).reshape(-1, width)
        products -= sums[rows > 0].T @ (sums[rows > 0] / rows[rows > 0, None])
    return products


def solve(counts: np.ndarray, matrix: np.ndarray) -> tuple[float, float | None]:
    """The arm's support, and its effect on the value, from the products of one fit and the rows of its levels."""
    levels = np.flatnonzero(counts)
    scale = np.sqrt(counts[levels])
    sizes, directions = np.linalg.eigh(matrix[np.ix_(levels, levels)] / np.outer(scale, scale))
    directions = directions[:, sizes > NO_DIRECTION] / np.sqrt(sizes[sizes > NO_DIRECTION])
    of_arm, of_value = (directions.T @ (matrix[levels, c] / scale) for c in (-2, -1))
    support = max(matrix[-2, -2] - of_arm @ of_arm, 0.0)
    return support, (matrix[-2, -1] - of_arm @ of_value) / support if support >= LEAST_SUPPORT else None


def fit_part(cells: pd.DataFrame) -> pd.DataFrame:
    """Each measure's products over one part of a test, or its solution if that is the whole test."""
    place, names = pd.factorize(np.concatenate([cells[d] for d in DIMENSIONS]))
    levels, width = place.reshape(len(DIMENSIONS), -1), len(names) + 2
    site, arm = pd.factorize(cells["site"], use_na_sentinel=False)[0], cells[ARM].to_numpy()
    found = []
    for measure in MEASURES:
        n, total = cells[f"n_{measure}"].to_numpy(), cells[f"total_{measure}"].fillna(0.0).to_numpy()
        if not n.any():
            continue
        counts = sum(np.bincount(at, n, len(names)) for at in levels)
        products = level_products(site, levels, width, arm, n, total)
        whole = cells["parts"].iat[0] == 1
        found.append((*cells[cmp.TEST].iloc[0], measure, n.sum(), n[arm == 0].sum(), total[arm == 0].sum(),
                      *((*solve(counts, products), None, None, None) if whole else (None, None, names, counts, products.ravel()))))
    return pd.DataFrame(found, columns=[c.split()[0] for c in PARTS.split(", ")])


def solve_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The solution of one fit from the products of its parts."""
    place: dict[str, int] = {}
    counts, matrix, sums = np.zeros(0), np.zeros((2, 2)), np.zeros(3)
    for batch in batches:
        for part in batch.itertuples():
            known = len(place)
            at = np.array([place.setdefault(name, len(place)) for name in part.names])
            counts = np.pad(counts, (0, len(place) - known))
            matrix = np.insert(matrix, [known] * (len(place) - known), 0.0, axis=0)  # arm and value stay last
            matrix = np.insert(matrix, [known] * (len(place) - known), 0.0, axis=1)
            counts[at] += part.counts
            at = np.r_[at, -2, -1]
            matrix[np.ix_(at, at)] += part.products.reshape(len(at), -1)
            sums += (part.rows, part.default_rows, part.default_total)
    yield pd.DataFrame([(*batch[FIT].iloc[0], int(sums[0]), int(sums[1]), sums[2], *solve(counts, matrix))],
                       columns=[c.split()[0] for c in SOLVED.split(", ")])


def adjusted_test_effects(facts: DataFrame, min_imps: int = MIN_IMPS) -> DataFrame:
    """Per compared test and measure: the plain change in percent, and the change with date, site,
    size and format held equal.

    ``support`` tells how much of the arms runs on shared traffic, in rows. Below 0.1, or with a
    default mean of 0, there is no adjusted change. Infinite values and NaN take no part in the fit.
    A null date, site, size or format is a level of its own.
    """
    parsed = cmp.parse_variant_tag(facts)
    stats = materialize(cmp.spelling_stats(parsed))
    cells = traffic_cells(finite_measures(parsed), eligible_variants(stats, min_imps), stats)
    parts = materialize(cells.groupBy(*cmp.TEST, "part").applyInPandas(fit_part, PARTS))
    solved = parts.filter("names IS NULL").select(*[c.split()[0] for c in SOLVED.split(", ")])
    fits = solved.unionByName(parts.filter("names IS NOT NULL").groupBy(*FIT).applyInPandas(solve_parts, SOLVED))
    changes = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}_delta_pct").alias("change_pct")) for m in MEASURES]))
    tests = cmp.comparison_of_stats(stats, min_imps, merge_spellings=True).select(*cmp.TEST, changes)
    mean = F.try_divide("default_total", "default_rows")
    return tests.join(fits, FIT, "left").select(
        *FIT, F.coalesce("rows", F.lit(0).cast("long")).alias("rows"), "change_pct",
        F.coalesce("support", F.lit(0.0)).alias("support"),
        (F.try_divide(F.col("effect"), mean) * 100).alias("adjusted_change_pct"))
