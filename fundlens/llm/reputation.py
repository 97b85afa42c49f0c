"""Judging pages by address: hand-written rules, then the host's reputation.

A host's share of bad pages is estimated from its labelled pages and shrunk
towards its registered domain, that towards its suffix, and that towards all
pages: each level's estimate is the beta prior of the level below.  How
strongly a level pulls follows from how much its members differ (empirical
Bayes).  A host is blocked when even the lower bound of its estimate is too
high, so one unlucky page blocks nobody.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.tables import keep, read


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, and paths that begin with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
         Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"))
#: Bounds for the number of pages that a prior counts as much as.
LEAST_PULL, MOST_PULL = 1.0, 1000.0


#: Common suffixes of two labels under which anyone can register; any last label is one too.
#: Pass the full public suffix list, also with its ``*.`` and ``!`` rules, to know all.
SUFFIXES = tuple(f"{kind}.{country}" for country, kinds in {
    "uk": "ac co gov ltd me net nhs org plc police sch", "au": "asn com edu gov id net org",
    "jp": "ac ad co ed go gr lg ne or", "nz": "ac co geek gen govt iwi maori net org school",
    "za": "ac co gov net org web", "br": "art blog com edu gov net org", "in": "ac co edu firm gen gov ind net org res",
    "kr": "ac co go ne or pe re", "il": "ac co gov muni net org", "th": "ac co go in mi net or",
    "id": "ac co go my net or sch web", "cn": "ac com edu gov net org", "tw": "com edu gov idv net org",
    "hk": "com edu gov idv net org", "sg": "com edu gov net org", "my": "com edu gov name net org",
    "tr": "bel com edu gen gov k12 net org web", "mx": "com edu gob net org", "ar": "com edu gob net org",
    "co": "com edu gov net nom org", "pe": "com edu gob net nom org", "ua": "com edu gov in net org",
    "pl": "com edu gov info net org", "es": "com edu gob nom org", "vn": "com edu gov net org",
    "ph": "com edu gov net org", "pk": "com edu gov net org", "eg": "com edu gov net org", "sa": "com edu gov net org",
    "ng": "com edu gov net org", "ke": "ac co go ne or", "at": "ac co gv or"}.items() for kind in kinds.split())


def registered(host: Column, suffixes: Sequence[str] = SUFFIXES) -> Column:
    """A host's public ``suffix`` and its registered ``domain``, one label more, as a struct."""
    last = lambda n: F.substring_index(host, ".", -n)
    by_size = {}
    for rule in suffixes:
        by_size.setdefault(rule.count(".") + 1, []).append(rule)
    parts = lambda n: F.struct(last(n).alias("suffix"), last(n + 1).alias("domain"))
    labels = F.size(F.split(host, r"\."))
    cases = [F.when(F.concat(F.lit("!"), last(n)).isin(by_size[n]), parts(n - 1))
             for n in by_size if any(rule.startswith("!") for rule in by_size[n])]
    for n in sorted(by_size, reverse=True):
        fits = last(n).isin(by_size[n])
        if n > 1 and any(rule.startswith("*.") for rule in by_size[n]):
            fits |= F.concat(F.lit("*."), last(n - 1)).isin(by_size[n])
        cases.append(F.when((labels >= n) & fits, parts(n)))
    return F.coalesce(*cases, parts(1))


def host_of(url: Column) -> Column:
    """What follows ``://`` up to ``/``, ``?`` or ``#``, with A to Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null.

    The rules become part of the query, so keep the list to some thousands.
    """
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in ordered]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _pull(level: DataFrame) -> tuple[float, float]:
    """The overall share of bad pages, and how many pages a prior should count as.

    Compares how far the members' shares lie apart with what chance alone
    would give (method of moments).
    """
    total = level.agg(F.sum("bad").alias("bad"), F.sum("seen").alias("seen")).first()
    if not total.seen:
        return 0.0, MOST_PULL
    share = total.bad / total.seen
    spread = level.where("seen > 0").agg(
        F.sum(F.col("seen") * (F.col("bad") / F.col("seen") - share) ** 2).alias("between"),
        F.count("*").alias("members"), F.sum(F.col("seen").cast("double") ** 2).alias("squares")).first()
    chance = share * (1 - share)
    room = total.seen - spread.squares / total.seen
    if chance == 0 or room <= 0:
        return share, MOST_PULL
    related = (spread.between / chance - (spread.members - 1)) / room
    return share, min(max(1 / related - 1 if related > 0 else MOST_PULL, LEAST_PULL), MOST_PULL)


def host_reputation(outcomes: DataFrame, deviations: float = 2.0, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """Estimated share of bad pages for each host, with its lower and upper bound.

    ``outcomes`` has ``host`` and ``bad`` (true, false, or null if not labelled), one
    row for each page.  The bounds are ``deviations`` standard deviations away.
    ``suffixes`` are the public suffixes of more than one label.
    """
    hosts = outcomes.groupBy("host").agg(F.count_if("bad").alias("bad"), F.count("bad").alias("seen"))
    hosts = hosts.withColumn("name", registered(F.col("host"), suffixes)).select("host", "bad", "seen", "name.*")
    hosts = keep(hosts, "hosts")
    levels = {"suffix": ["suffix"], "domain": ["domain", "suffix"]}
    share, _ = _pull(hosts)
    prior = F.lit(share)
    known = hosts
    for name, columns in levels.items():
        level = hosts.groupBy(*columns).agg(F.sum("bad").alias("level_bad"), F.sum("seen").alias("level_seen"))
        _, pull = _pull(level.select(F.col("level_bad").alias("bad"), F.col("level_seen").alias("seen")))
        known = known.join(level, columns).withColumn(
            f"{name}_share", (F.col("level_bad") + pull * prior) / (F.col("level_seen") + pull)).drop(
            "level_bad", "level_seen")
        prior = F.col(f"{name}_share")
    _, pull = _pull(hosts)
    a = F.col("bad") + pull * prior
    b = F.col("seen") - F.col("bad") + pull * (1 - prior)
    mean, width = a / (a + b), deviations * F.sqrt(a * b / ((a + b) ** 2 * (a + b + 1)))
    return known.select("host", "bad", "seen", mean.alias("bad_share"),
                        F.greatest(mean - width, F.lit(0.0)).alias("at_least"),
                        F.least(mean + width, F.lit(1.0)).alias("at_most"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = RULES,
                most_bad: float = 0.4, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """Allow or block every page by its address.

    ``pages`` needs ``page_id`` and ``url``, and ``outcomes`` has ``page_id`` and ``bad``
    for labelled pages; other columns are ignored.  Returns a row for every row
    of ``pages``, repeated ones too: ``page_id``, ``host``, ``path``, the ``rule`` that
    decided (or null), the ``verdict`` and the host's ``bad_share``.  Without a
    rule, a page is blocked if its host's share of bad pages is surely over
    ``most_bad``.  A url that is null or has no ``://`` has an empty host and path;
    such pages are judged together, as one host.  A page labelled twice is bad
    if either label says so.
    """
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labels = outcomes.groupBy("page_id").agg(F.bool_or("bad").alias("bad"))
    known = host_reputation(pages.join(labels, "page_id", "left").select("host", "bad"), suffixes=suffixes)
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return (pages.join(known.select("host", "bad_share", "at_least"), "host", "left").withColumn("fit", rule)
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", F.when(F.col("at_least") > most_bad, "block").otherwise("allow"))
                    .alias("verdict"), "bad_share"))


def judge_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's verdict; the label with a page's number tells whether it is bad."""
    outcomes = read(spark, tables_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return judge_pages(read(spark, tables_dir, "pages"), outcomes)
