"""URL filtering by pattern rules that are indexed by their rarest literal token.

A rule is a regular expression with literal tokens that every URL it matches must
contain. Each rule is filed under the token that the fewest URLs contain. A URL's
own tokens then fetch its candidate rules, and only those expressions run on it. A rule
without such a token runs on every URL.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlift.llm.text import ascii_lower

#: Splits a URL and a rule's literals into tokens.
TOKEN_BREAK = r"[^a-z0-9]+"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """``tokens`` are the literals a matching URL always has; ``rank`` settles which match wins."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int
    listed: bool = True


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule ``host/path`` for a host, its subdomains and the paths that start alike.

    Among such rules the longest wins.
    """
    host, slash, path = site.partition("/")
    # The last path segment may go on in a URL, so only segments before it are whole tokens.
    whole = re.split(TOKEN_BREAK, host) + re.split(TOKEN_BREAK, path.lower())[:-1]
    pattern = rf"^([^/]*\.)?{re.escape(host)}{re.escape(slash + path)}"
    return UrlRule(site, verdict, pattern, tuple(t for t in whole if t), 1000 + len(site))


def word_rule(verdict: str, phrase: str) -> UrlRule:
    """A rule for a whole word, or words joined as in ``phrase``, anywhere in host or path.

    Longer phrases outrank shorter ones, and every site rule outranks both.
    """
    tokens = tuple(t for t in re.split(TOKEN_BREAK, phrase.lower()) if t)
    return UrlRule(phrase, verdict, rf"(?i)(^|[^a-z0-9]){re.escape(phrase)}([^a-z0-9]|$)", tokens, len(phrase), False)


def page_rule(verdict: str, name: str, pattern: str, *tokens: str) -> UrlRule:
    """A rule for an expression over host and path, which every word and site rule outranks.

    ``tokens`` are lower-case words that each match has between breaks; without any, the
    expression runs on every URL.
    """
    return UrlRule(name, verdict, pattern, tokens, 0, False)


#: Words of sites that offer gambling, adult content, unprescribed drugs or unlicensed copies.
UNWANTED_WORDS = (
    "casino", "poker", "roulette", "jackpot", "betting", "bets", "sportsbook", "bookmaker",
    "adult", "porn", "porno", "xxx", "sex", "nsfw", "hentai", "escort", "escorts", "camgirls",
    "viagra", "cialis", "levitra", "tramadol", "pills", "payday-loan", "payday-loans",
    "torrent", "torrents", "warez", "keygen", "nulled",
)
#: Phrases that hold such a word and mean something else.
HARMLESS_PHRASES = (
    "adult-education", "adult-learning", "adult-literacy", "young-adult",
    "sex-education", "same-sex", "sex-discrimination", "casino-royale",
)
#: Pages that hold forms, lists or machine output instead of a text: name, expression, tokens.
TEXTLESS_PAGES = (
    ("login", r"(?i)/login(\.[a-z]+)?/?$", "login"),
    ("blog login", r"(?i)/wp-login\.php$", "wp", "login", "php"),
    ("sign-in", r"(?i)/sign-?in/?$"),
    ("cart", r"(?i)/cart/?$", "cart"),
    ("checkout", r"(?i)/checkout(/|$)", "checkout"),
    ("script", r"(?i)/cgi-bin/", "cgi", "bin"),
    ("calendar", r"(?i)/calendar/[0-9]{4}/[0-9]{1,2}(/|$)", "calendar"),
    ("tag list", r"(?i)/tag/[^/]+/page/[0-9]+/?$", "tag", "page"),
    ("category list", r"(?i)/category/[^/]+/page/[0-9]+/?$", "category", "page"),
    ("feed", r"(?i)/(feed|rss)\.xml$", "xml"),
    ("bare address", r"^[0-9]{1,3}(\.[0-9]{1,3}){3}(:[0-9]+)?(/|$)"),
)


def general_rules() -> list[UrlRule]:
    """Rules for any site: unwanted words but for harmless phrases, and pages without a text."""
    words = [word_rule("block", w) for w in UNWANTED_WORDS] + [word_rule("allow", p) for p in HARMLESS_PHRASES]
    return words + [page_rule("block", *page) for page in TEXTLESS_PAGES]


def judge_urls(urls: DataFrame, rules: Sequence[UrlRule], default: str = "allow") -> DataFrame:
    """Every row of ``urls`` (page_id, url) with host, path, the listed rule that decided and the verdict.

    ``host`` is what follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z
    lower-cased; ``path`` follows it up to ``?`` or ``#``. Both are empty for a null URL or
    one without ``://``. ``rule`` is null where no listed rule fits; an unlisted word or page
    rule then still decides ``verdict``, and ``default`` does without any. Repeated rows and
    null page ids stay as they are. Other columns are ignored.

    The rule index is broadcast. Its size is the length of ``rules``, an argument that
    does not grow with the data. URLs are reduced to distinct sites and paths first.
    """
    spark = urls.sparkSession
    url = F.coalesce(F.col("url"), F.lit(""))
    pages = urls.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, URL_PARTS, 1)).alias("host"),
        F.regexp_extract(url, URL_PARTS, 2).alias("path"),
    )
    places = pages.select("host", "path").distinct()
    # Rules without a token are filed under the empty one, which every URL then has.
    everywhere = F.array(*[F.lit("")] * any(not rule.tokens for rule in rules)).cast("array<string>")
    tokens = places.select(
        "host",
        "path",
        F.explode(F.array_distinct(F.concat(everywhere, F.split(ascii_lower(F.concat_ws("/", "host", "path")), TOKEN_BREAK)))).alias("token"),
    )
    wanted = sorted({t for rule in rules for t in rule.tokens})
    # One row per token of the rules.
    seen = dict(tokens.where(F.col("token").isin(wanted)).groupBy("token").count().collect()) if wanted else {}
    index = [
        (min(rule.tokens, key=lambda t: (seen.get(t, 0), t), default=""), rule.pattern, rule.rank, rule.name, rule.verdict, rule.listed)
        for rule in rules
    ]
    indexed = spark.createDataFrame(
        index, "token string, pattern string, rank int, name string, verdict string, listed boolean"
    )
    best = (
        tokens.join(F.broadcast(indexed), "token")
        .where(F.expr("concat(host, path) rlike pattern"))
        .groupBy("host", "path")
        .agg(F.max(F.struct("rank", "name", "verdict", "listed")).alias("best"))
    )
    return pages.join(best, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.when(F.col("best.listed"), F.col("best.name")).alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
