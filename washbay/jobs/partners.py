"""Jobs over the film listings of partners (``partner_films``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from washbay.jobs.tables import load
from washbay.operators import linkage, regression
from washbay.operators.components import connected_components
from washbay.operators.linkage import Comparison, Side
from washbay.storage import RunFolder

#: Accented letters of European titles and the plain letters they stand for.
ACCENTED, PLAIN = "áàâäãåçéèêëíìîïñóòôöõøúùûüýÿ", "aaaaaaceeeeiiiinoooooouuuuyy"
FIGURES = ["screens", "opening_gross", "total_gross", "admissions"]
#: Territories release a film within so many days of each other; listings a year apart are different films.
RELEASE_DAYS, YEAR_DAYS = 60, 365


def plain_title(title: Column) -> Column:
    """A title's letters and digits in lower case, without accents, article or a year in brackets; NULL if nothing is left."""
    lower = F.translate(F.lower(F.trim(title)), ACCENTED, PLAIN)
    without = F.regexp_replace(F.regexp_replace(lower, r"\s*\(\d{4}\)\s*$", ""), r"^(the|an?)\s+|\s*,\s*(the|an?)\s*$", "")
    return F.nullif(F.regexp_replace(without, r"[^\p{L}\p{N}]", ""), F.lit(""))


def _title_level(a: Side, b: Side) -> Column:
    """Equal; one slip (a letter lost, doubled, replaced or two swapped); a slip on either side; different."""
    x, y = a("plain"), b("plain")
    away, length = F.levenshtein(x, y), F.least(F.length(x), F.length(y))
    swapped = (away == 2) & (F.array_sort(F.split(x, "")) == F.array_sort(F.split(y, "")))
    level = F.when(x == y, 0).when((away == 1) | swapped, 1).when((away <= 4) & (away * 4 <= length), 2).otherwise(3)
    return F.when(x.isNotNull() & y.isNotNull(), level)


def _date_level(a: Side, b: Side) -> Column:
    apart = F.abs(F.datediff(a("release_date"), b("release_date")))
    return F.when(apart == 0, 0).when(apart <= RELEASE_DAYS, 1).when(apart.isNotNull(), 2)


def _year_level(a: Side, b: Side) -> Column:
    """Only where a date is missing, which says the same and more."""
    apart = F.abs(a("year") - b("year"))
    return F.when(F.datediff(a("release_date"), b("release_date")).isNull(), F.when(apart == 0, 0).when(apart == 1, 1).when(apart.isNotNull(), 2))


def _duration_level(a: Side, b: Side) -> Column:
    apart = F.abs(a("duration") - b("duration"))
    return F.when(apart == 0, 0).when(apart <= 6, 1).when(apart.isNotNull(), 2)


def _figures_level(a: Side, b: Side) -> Column:
    """A gross or the admissions equal; all within a fifth of each other; different."""
    known = [a(c).isNotNull() & b(c).isNotNull() for c in FIGURES]
    equal = [F.coalesce((a(c) == b(c)) & (a(c) > 0), F.lit(False)) for c in FIGURES[1:]]
    far = [F.coalesce(F.abs(a(c) - b(c)) > 0.2 * F.greatest(a(c), b(c)), F.lit(False)) for c in FIGURES]
    either = lambda tests: F.exists(F.array(*tests), lambda test: test)
    return F.when(either(known), F.when(either(equal), 0).when(~either(far), 1).otherwise(2))


def _same_level(name: str):
    return lambda a, b: F.when(a(name) == b(name), 0).when(a(name).isNotNull() & b(name).isNotNull(), 1)


COMPARISONS = [
    Comparison("title_level", 4, _title_level),
    Comparison("date_level", 3, _date_level),
    Comparison("year_level", 3, _year_level),
    Comparison("duration_level", 3, _duration_level),
    Comparison("figures_level", 3, _figures_level),
    Comparison("country_level", 2, _same_level("country")),
]
#: Columns that two listings of one film are likely to agree in, some of them at least.
BLOCKS = [
    ["plain", "year"],
    ["plain", "duration"],
    ["plain", "country"],
    ["release_date", "duration"],
    ["release_date", "start"],
    ["release_date", "end"],
    ["opening_gross"],
    ["total_gross"],
    ["admissions"],
]


def link_listings(listings: DataFrame) -> DataFrame:
    """(listing_id, entity_id) per listing: the smallest listing_id among those of its film.

    Listings that agree in title but for case and outer white space, release date and duration are always one film; those released
    more than a year apart never are. A listing without a date joins only the dated listing it fits best, so it can't tie two films together.
    """
    folder = RunFolder(listings.sparkSession, "film-links")
    described = listings.select(
        "listing_id",
        F.lower(F.regexp_replace("title", r"^\s+|\s+$", "")).alias("named"),
        plain_title(F.col("title")).alias("plain"),
        "release_date",
        F.coalesce(F.year("release_date"), "release_year").alias("year"),
        "duration",
        "country",
        *FIGURES,
    )
    # Listings that say the same are one row from here on, however often they were sent.
    said = [c for c in described.columns if c != "listing_id"]
    described = folder.write(described.withColumn("said", F.sha2(F.to_json(F.struct(*said)), 256)), "listings")
    distinct = described.groupBy("said").agg(F.min("listing_id").alias("id"), *(F.first(c).alias(c) for c in said))
    rows = folder.write(distinct.withColumns({"start": F.substring("plain", 1, 4), "end": F.substring("plain", -4, 4)}), "distinct")
    pairs = linkage.candidate_pairs(rows, "id", BLOCKS)
    compared = folder.write(linkage.compare(rows, "id", pairs, COMPARISONS), "compared")
    odds = linkage.fit_matches(compared, COMPARISONS).log_odds()
    likely = compared.withColumn("odds", odds).where((F.col("odds") > 0) & F.coalesce(F.col("date_level") < 2, F.lit(True)))
    found = folder.write(_films(rows, likely.select("a", "b", "odds"), folder), "films")
    films = described.select("listing_id", "said").join(rows.select("said", "id"), "said").join(found, "id")
    names = films.groupBy("film").agg(F.min("listing_id").alias("entity_id"))
    return films.join(names, "film").select("listing_id", "entity_id")


def _films(rows: DataFrame, likely: DataFrame, folder: RunFolder) -> DataFrame:
    """(id, film) for each of ``rows``, tied together by the ``likely`` pairs (a, b, odds)."""
    dates = rows.select("id", "release_date")
    dated = dates.where("release_date IS NOT NULL").select("id")
    both_ways = likely.union(likely.select("b", "a", "odds")).toDF("id", "partner", "odds")
    undated = both_ways.join(dated, "id", "left_anti")
    to_dated = undated.join(dated.withColumnRenamed("id", "partner"), "partner", "left_semi")
    best = F.max_by("partner", F.struct("odds", (-F.col("partner")).alias("first")))
    anchors = folder.write(to_dated.groupBy("id").agg(best.alias("anchor")), "anchors")
    alone = undated.join(anchors, "id", "left_anti").join(anchors.select(F.col("id").alias("partner")), "partner", "left_anti")
    certain = rows.where("named <> '' AND release_date IS NOT NULL AND duration IS NOT NULL")
    named = ["named", "release_date", "duration"]
    firsts = certain.groupBy(*named).agg(F.min("id").alias("a"))
    links = [
        likely.join(dated.withColumnRenamed("id", "a"), "a", "left_semi").join(dated.withColumnRenamed("id", "b"), "b", "left_semi").select("a", "b"),
        alone.select(F.col("id").alias("a"), F.col("partner").alias("b")),
        certain.join(firsts, named).select("a", F.col("id").alias("b")),
    ]
    roots = connected_components(links[0].union(links[1]).union(links[2]), folder)
    tied = dates.join(roots, F.col("id") == F.col("node"), "left").select("id", "release_date", F.coalesce("root", "id").alias("root"))
    # A chain of releases can grow longer than a year; then it is cut into years, never within a day.
    spans = tied.groupBy("root").agg(F.min("release_date").alias("begin"), F.max("release_date").alias("end"))
    cut = F.when(F.datediff("end", "begin") > YEAR_DAYS, F.floor(F.datediff("release_date", "begin") / (YEAR_DAYS + 1)))
    films = tied.join(spans, "root").select("id", F.struct("root", F.coalesce(cut, F.lit(0)).alias("part")).alias("film"))
    followed = anchors.join(films.withColumnRenamed("id", "anchor"), "anchor").select("id", "film")
    return films.join(anchors, "id", "left_anti").unionByName(followed)


def linked_film_records(spark: SparkSession, folder: str) -> DataFrame:
    """Which partner listings describe the same film."""
    return link_listings(load(spark, folder, "partner_films"))


def box_office_filled_from_others(spark: SparkSession, folder: str) -> DataFrame:
    """Box office figures of every listing, gaps filled from its other figures."""
    listings = load(spark, folder, "partner_films").select("listing_id", *FIGURES)
    return regression.fill_from_others(listings, FIGURES)
