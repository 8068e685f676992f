"""Search for secrets with a trigram inverted index in front of the expressions.

Each rule's expression yields a Boolean query over the trigrams that a match must
contain. An index maps those trigrams to the texts that hold them. Intersecting its
postings leaves the candidates of a rule, and only those are searched with the
expression. A rule without mandatory trigrams searches every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlift.llm.text import bind, running, text_version, whole_text

MASK = "[secret removed]"
#: A part of an expression with more alternatives than this counts as unknown text.
MOST_TEXTS = 16


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret and the expression that finds it.

    ``value_group`` is the group that must have ``min_chars`` characters, 0 for the whole
    match. The expression takes a match first and the length decides afterwards.
    """

    kind: str
    expression: str
    min_chars: int = 0
    value_group: int = 0


#: What stands after the header of a private key. Lines may be indented, quoted or joined by
#: escapes such as "\n". Possessive steps keep the search linear and its stack flat.
_GAP = r"(?:[\s\"'>#|*,]|\\[nrt])*+"
KEY_BODY = (
    rf"(?:{_GAP}[A-Za-z]++-[A-Za-z]++:\x20?[A-Za-z0-9,-]++)*+"  # headers of an encrypted key
    r"(?:[A-Za-z0-9+/=\s\\\"'<>&;#|*,]*+-----END[A-Z ]*PRIVATE KEY-----"
    # Without an end marker: long runs, then a shorter one that is padded or fills its line.
    rf"|(?:{_GAP}[A-Za-z0-9+/]{{20,}}+=*+)*+(?:{_GAP}[A-Za-z0-9+/]++(?:=++|(?=[\x20\t\r\"',]*+(?:\n|\\[nr]|(?![\s\S])))))?+)"
)

#: In the order in which spans with the same start are listed.
RULES = (
    SecretRule(
        "assign",
        r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        min_chars=12,
        value_group=1,
    ),
    # Runs of one character class: asking for the length at once finds the same runs.
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("private_key", r"-----BEGIN[A-Z ]*PRIVATE KEY-----" + KEY_BODY),
    SecretRule("repository", r"gh[opusr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
BASE_KINDS = ("assign", "access", "hex")

#: A disjunction of conjunctions of trigrams.
TrigramQuery = frozenset[frozenset[str]]


def _texts(step) -> set[str] | None:
    """All texts that one step of a parsed expression can match, or None if there are many."""
    kind, value = str(step[0]), step[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind == "AT" or kind.startswith("ASSERT"):
        return {""}
    if kind == "BRANCH":
        found = [_joined(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if kind == "SUBPATTERN":
        return _joined(value[-1])
    if kind.endswith("REPEAT") and value[1] == 1:
        found = _joined(value[2])
        return found if value[0] == 1 or found is None else found | {""}
    return None


def _joined(steps) -> set[str] | None:
    joined = {""}
    for step in steps:
        texts = _texts(step)
        if texts is None or len(texts) * len(joined) > MOST_TEXTS:
            return None
        joined = {a + b for a in joined for b in texts}
    return joined


def trigram_query(expression: str) -> TrigramQuery | None:
    """What every match of ``expression`` contains, or None if no trigram is mandatory.

    The steps of the expression that can match few texts only are read as runs of literal text,
    and each other step breaks the run. A match contains one text of each run, so each run of
    texts with three letters or more gives a query. The one with the fewest alternatives is
    kept, and of those the longest text. Letter case is ignored.
    """
    runs, current = [], {""}
    for step in regex_parser.parse(expression):
        texts = _texts(step)
        if texts is None or len(texts) * len(current) > MOST_TEXTS:
            runs.append(current)
            current = {""} if texts is None else texts
        else:
            current = {a + b for a in current for b in texts}
    known = [run for run in [*runs, current] if min(map(len, run)) >= 3]
    best = min(known, key=lambda run: (len(run), -min(map(len, run))), default=None)
    return best and frozenset(frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in best)


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc_id, version) of the given trigrams, letter case ignored.

    A trigram that a third of all texts hold has that many postings. They stay spread over
    the tasks that read the texts.
    """
    lower = F.lower(whole_text())
    held = bind(lower, lambda t: F.array_compact(F.array(*[F.when(F.contains(t, F.lit(g)), g) for g in trigrams])))
    # The hash comes first, or every posting would hash the whole text again.
    return docs.select("doc_id", text_version(), held.alias("held")).select("doc_id", "version", F.explode("held").alias("trigram"))


def candidate_rules(docs: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """doc_id, version and ``kinds``: the rules with mandatory trigrams that may match there."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.expression))}
    trigrams = sorted({g for q in queries.values() for conjunction in q for g in conjunction})
    # One bit for each trigram, so postings of a text intersect as they are combined.
    words = -(-len(trigrams) // 62)
    place = {g: (i // 62, 1 << (i % 62)) for i, g in enumerate(trigrams)}
    bit = lambda w: F.coalesce(*[F.when(F.col("trigram") == g, F.lit(b)) for g, (at, b) in place.items() if at == w], F.lit(0))
    postings = trigram_index(docs, trigrams).groupBy("doc_id", "version")
    masks = postings.agg(*[F.bit_or(bit(w)).alias(f"mask{w}") for w in range(max(words, 1))])

    def holds(conjunction: frozenset[str]) -> Column:
        test = F.lit(True)
        for w in range(words):
            need = sum(b for g, (at, b) in place.items() if at == w and g in conjunction)
            test = test & (F.col(f"mask{w}").bitwiseAND(F.lit(need)) == need)
        return test

    kinds = [F.when(F.greatest(*[holds(c) for c in [*q, *q]]), kind) for kind, q in queries.items()]
    return masks.select("doc_id", "version", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")


def _spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Spans of the rule in ``text`` in code points, as (start, rank, kind, end)."""
    pattern = F.lit(rule.expression)
    found = F.struct(
        F.split(text, rule.expression, -1).alias("between"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(rule.value_group)).alias("value"),
    )

    def placed(m: Column) -> Column:
        # Texts between matches and the matches themselves take turns, so lengths add up to places.
        steps = F.transform(m["whole"], lambda w, i: F.length(m["between"][i]) + F.length(w))

        def spans(begins: Column) -> Column:
            span = lambda w, i: F.struct(
                (begins[i] + F.length(m["between"][i])).alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), begins[i + 1].alias("end")
            )
            found = F.transform(m["whole"], lambda w, i: F.when(F.length(m["value"][i]) >= rule.min_chars, span(w, i)))
            return F.array_compact(found)

        return bind(running(steps, lambda a, b: a + b, F.lit(0)), spans)

    return F.when(F.regexp_like(text, pattern), bind(found, placed)).otherwise(_no_spans())


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Every row of ``docs`` with ``spans``: all secrets as (start, rank, kind, end), by start and rank.

    Places count code points and the end is exclusive. Matches of one rule don't overlap,
    those of different rules may. A null text is empty. Rows with a null doc_id are searched
    with every rule. Repeated rows have the same spans. All columns of ``docs`` are kept but
    one named ``spans``, which is replaced.
    """
    given = [c for c in docs.columns if c.lower() != "spans"]
    kinds = candidate_rules(docs.where(F.col("doc_id").isNotNull()), rules).select(
        F.col("doc_id").alias("_doc"), F.col("version").alias("_version"), F.col("kinds").alias("_kinds")
    )
    searched = docs.select(*given, whole_text().alias("_text")).join(
        kinds.hint("merge"), (F.col("doc_id") == F.col("_doc")) & (F.xxhash64("_text") == F.col("_version")), "left"
    )
    spans = []
    for rank, rule in enumerate(rules):
        found = _spans(F.col("_text"), rule, rank)
        if trigram_query(rule.expression):
            may = F.coalesce(F.array_contains("_kinds", rule.kind), F.lit(False)) | F.col("doc_id").isNull()
            found = F.when(may, found).otherwise(_no_spans())
        spans.append(found)
    return searched.withColumn("spans", F.sort_array(F.concat(*spans))).select(*given, "spans")


def mask_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, mask: str = MASK) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mask``; overlapping secrets become one.

    Texts without a secret stay as they are, null ones included.
    """
    text = F.col("text")

    def cleaned(spans: Column, wide: Column) -> Column:
        # Four bytes a character, so that a part of a long text is found without reading up to it.
        part = lambda start, end: F.decode(F.substring(wide, start * 4 + 1, (end - start) * 4), "UTF-32")

        def joined(ends: Column) -> Column:
            # A secret that starts before the end of an earlier one belongs to the same mask.
            between = F.transform(spans, lambda s, i: F.when(s["start"] >= ends[i], part(ends[i], s["start"])))
            rest = part(F.element_at(ends, -1), (F.octet_length(wide) / 4).cast("int"))
            return F.array_join(F.concat(F.array_compact(between), F.array(rest)), mask)

        return bind(running(F.transform(spans, lambda s: s["end"]), F.greatest, F.lit(0)), joined)

    found = find_secrets(docs, rules)
    return found.withColumn("text", F.when(F.size("spans") == 0, text).otherwise(bind(F.encode(text, "UTF-32"), lambda wide: cleaned(F.col("spans"), wide)))).select(docs.columns)
