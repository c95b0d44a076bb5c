import datetime as dt
import random
from itertools import combinations

import pytest

from washbay.jobs import partners

SHAPE = """listing_id long, partner string, partner_ref string, title string, release_date date, release_year int, duration int,
country string, currency string, distributor string, screens int, opening_gross long, total_gross long, admissions long"""


def made_up_listings(films=500):
    """(listing, film) of made-up films: each is listed one to four times, with slips, gaps and shifted dates."""
    draw = random.Random(8)
    syllables = ["ka", "lo", "mir", "ten", "ous", "bel", "fra", "nor", "quil", "sa"]
    number = 0
    for film in range(films):
        title = " ".join("".join(draw.choices(syllables, k=draw.randint(2, 4))).title() for _ in range(draw.randint(1, 4)))
        date, minutes, country = dt.date(2006, 1, 6) + dt.timedelta(7 * draw.randrange(900)), draw.randint(70, 170), draw.choice(["US", "FR", "JP"])
        gross = draw.randint(10**6, 10**8)
        for _ in range(draw.randint(1, 4)):
            at = draw.randrange(len(title))
            name = draw.choice([title, title, title.upper(), title + " ", f"{title} (2011)", title[:at] + "x" + title[at + 1 :], title[:at] + title[at + 1 :]])
            day = date + dt.timedelta(7 * draw.randint(1, 8)) if draw.random() < 0.1 else date
            gap = lambda value, share: None if draw.random() < share else value
            money = [None] * 4 if draw.random() < 0.3 else [gross // 10**5, gross // 4, draw.choice([gross, int(gross * 1.05)]), gross // 9]
            yield (number, "p", str(number), gap(name, 0.01), gap(day, 0.12), gap(day.year, 0.2), gap(minutes, 0.1), gap(country, 0.05), None, None, *money), film
            number += 1


def test_listings_of_made_up_films(spark):
    rows, films = zip(*made_up_listings())
    entities = {r["listing_id"]: r["entity_id"] for r in partners.link_listings(spark.createDataFrame([*rows], SHAPE)).collect()}
    assert sorted(entities) == [r[0] for r in rows]
    pairs = list(combinations(range(len(rows)), 2))
    found = {p for p in pairs if entities[p[0]] == entities[p[1]]}
    true = {p for p in pairs if films[p[0]] == films[p[1]]}
    assert len(found & true) >= 0.95 * len(found) and len(found & true) >= 0.9 * len(true)
    assert all(entity == min(i for i in entities if entities[i] == entity) for entity in set(entities.values()))
    shuffled = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SHAPE).repartition(7).withColumn("partner_ref", partners.F.lit("n/a"))
    assert {r["listing_id"]: r["entity_id"] for r in partners.link_listings(shuffled).collect()} == entities


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_certain_cases_of_the_partner_table(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    entities = {r["listing_id"]: r["entity_id"] for r in partners.linked_film_records(spark, folder).collect()}
    listings = spark.read.parquet(f"{folder}/partner_films.parquet").collect()
    assert len(entities) == len({r["listing_id"] for r in listings})
    same, spans = {}, {}
    for r in listings:
        if (r["title"] or "").strip() and r["release_date"] and r["duration"] is not None:
            same.setdefault((r["title"].strip().lower(), r["release_date"], r["duration"]), set()).add(entities[r["listing_id"]])
        if r["release_date"]:
            spans.setdefault(entities[r["listing_id"]], []).append(r["release_date"])
    assert all(len(found) == 1 for found in same.values())
    assert all((max(dates) - min(dates)).days <= 365 for dates in spans.values())


def test_no_listings(spark):
    assert partners.link_listings(spark.createDataFrame([], SHAPE)).count() == 0
