"""Finding personal data by labelers that vote, weighed by expectation maximisation.

Strict patterns find emails, IP addresses, payment cards and phone numbers; what
they find and their check accepts is always reported. Wide patterns add candidates in
other notations. For each candidate three labelers vote: its form, a gazetteer
(domain ends, card issuers, dialling codes) and the words before it. Nobody marks any
candidate by hand: expectation maximisation over the votes of the whole corpus
estimates how reliable each labeler is, and so how likely each combination of
votes means personal data. A naive Bayes classifier trained on those likelihoods,
which also sees a candidate's surroundings, decides on the wide ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log, prod

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from lotledger.llm.storage import stored

#: Characters before a candidate that the context labeler reads.
CONTEXT = 40
#: Least probability with which a wide candidate is reported.
LEAST = 0.9
#: A labeler counts as right at this rate before any vote is seen, with the weight of so many votes.
RIGHT, WEIGHT = 0.8, 20.0
#: Rounds of expectation maximisation.
ROUNDS = 50

LABELERS = ["form", "listed", "context"]
FEATURES = [*LABELERS, "wide", "left", "right"]


@dataclass(frozen=True)
class Kind:
    """Patterns of one kind of personal data. Quantifiers are possessive, so that they take linear time and no stack."""

    name: str
    strict: str                 # what is always looked for
    strict_sign: str            # what a text with such a find has, quickly found
    wide: str                   # other notations
    wide_sign: str
    form: str                   # well-formed candidates
    listed: str                 # candidates that a gazetteer knows
    context: str                # words that announce this kind


_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"

KINDS = [
    Kind("email",
         r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@",
         r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+(?: at | ?[\[({<] ?(?:at|@) ?[\])}>] ?)[a-z0-9-]{1,63}+"
         r"(?:(?: dot | ?[\[({<] ?(?:dot|\.) ?[\])}>] ?|\.)[a-z0-9-]{1,63}+){1,5}+",
         r" [Dd][Oo][Tt] |[\[({<] ?(?:[Aa][Tt]|@) ?[\])}>]",
         r"(?i)^[a-z0-9][^@]*(?:@| ?[\[({<] ?(?:at|@) ?[\])}>]).*[a-z]{2,}$",
         # ends of common domains
         r"(?i)[ .\])}>](?:com|org|net|edu|gov|int|info|biz|io|ai|app|dev|eu|uk|us|ca|au|de|fr|es|it|pt|nl|be|ch|at|se|no|dk|fi|pl|cz|ru|ua|"
         r"br|mx|ar|cl|co|jp|kr|cn|in|za|example|test)$",
         r"e-?mail|courriel|correo|contact|kontakt|write to|reach|schreib|escrib|mailto"),
    Kind("ip",
         r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
         r"\.[0-9]++\.[0-9]++\.[0-9]",
         r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])",
         ":[0-9A-Fa-f]{1,4}:[0-9A-Fa-f]{1,4}:",
         rf"^(?:{_PART}(?:\.|$)){{4}}$|:",
         # neither reserved nor multicast; global, local and link-local ranges of the long form
         r"(?i)^0*(?:[1-9][0-9]?|1[0-9]{2}|2[01][0-9]|22[0-3])\.|^(?:[23][0-9a-f]{3}|f[cd][0-9a-f]{2}|fe80):",
         r"\bip\b|ipv[46]|address|adresse|direcci|host|server|client|login|from"),
    Kind("card",
         r"[0-9](?:[ -]?[0-9]){15,}+",
         "[0-9](?:[ -]?[0-9]){15}",
         r"[0-9](?<![0-9A-Za-z.+-][0-9])(?:[ -]?[0-9]){12,14}+(?![ -]?[0-9]|[A-Za-z])",
         "[0-9](?:[ -]?[0-9]){12}",
         r"^(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{2,6}){2,4})$",
         # first digits of the large issuers
         r"^(?:4|5[1-5]|2[2-7]|3[0478]|35|36|6011|62|64|65|50|5[6-9]|6[0-9])",
         r"card|karte|carte|tarjeta|visa|master|amex|credit|kredit|cr[eé]dit"),
    Kind("phone",
         r"\+[0-9][ ().0-9-]+[0-9]",
         r"\+[0-9]",
         r"(?<![0-9A-Za-z+(.-])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![0-9A-Za-z]|[.-][0-9])",
         "[0-9][0-9][0-9][ .-][0-9][0-9][0-9][0-9]",
         r"^(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{1,5}\)|[0-9]{1,5})(?:[ .-]?[0-9]{2,5}){1,4}$",
         # dialling codes in use, or a trunk or area code in brackets
         r"^\+(?:1|7|2[0-7]|21[1368]|2[2-6][0-9]|29[0-9]|3[0-469]|3[578][0-9]|4[013-9]|42[0-9]|5[1-8]|5[09][0-9]|6[0-6]|6[789][0-9]|8[1246]|8[58][0-9]|"
         r"9[0-58]|9[679][0-9])|^\(|^0",
         r"phone|\btel|call|mobile|handy|m[oó]vil|portable|fax|rufen|llam|appel|whatsapp|sms"),
]
#: Words that announce numbers of other kinds.
OTHER = r"(?i)version|order|invoice|isbn|issn|\bid\b|\bsku\b|total|price|serial|build|commit|sha|hash|token|key|secret|=\s*[\"']?$"
NUMBERS = {kind.name: i for i, kind in enumerate(KINDS)}


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _accepted(kind: str, text: Column) -> Column:
    """The check that a find of the strict pattern must pass."""
    digits = F.length(_digits(text))
    return {"email": F.lit(True), "ip": text.rlike(KINDS[1].form), "phone": digits.between(8, 15),
            "card": digits.between(16, 19) & F.call_function("luhn_check", F.substring(_digits(text), 1, 19))}[kind]


def _finds(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` (row, id, text) with ``hits``: the finds of all patterns, each with the length of the gap before it and what stands around it.

    Most texts lack the sign that a pattern needs, or have no find; they are not searched, or not split.
    """
    patterns = [(kind, i, wide) for i, kind in enumerate(KINDS) for wide in (False, True)]
    for kind, i, wide in patterns:
        pattern, sign = (kind.wide, kind.wide_sign) if wide else (kind.strict, kind.strict_sign)
        docs = docs.withColumn(f"found_{i}_{wide}", F.when(text.rlike(sign), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))))
    docs = docs.withColumns({f"gaps_{i}_{wide}": F.when(F.size(f"found_{i}_{wide}") > 0, F.split(text, kind.wide if wide else kind.strict, -1))
                             for kind, i, wide in patterns})

    def placed(i: int, wide: bool) -> Column:
        gaps = F.col(f"gaps_{i}_{wide}")
        after = F.slice(gaps, F.lit(2), F.greatest(F.size(gaps), F.lit(1)))
        parts = F.arrays_zip(F.col(f"found_{i}_{wide}").alias("text"), gaps.alias("gap"), after.alias("rest"))
        return F.coalesce(F.filter(F.transform(parts, lambda f, place: F.struct(
            F.lit(i).alias("kind"), F.lit(wide).alias("wide"), place.alias("place"), f["text"].alias("text"), F.length(f["gap"]).alias("gap"),
            F.right(f["gap"], F.lit(CONTEXT)).alias("before"), F.left(f["rest"], F.lit(1)).alias("after"))), lambda f: f["text"].isNotNull()), F.array())

    return docs.select("row", "id", F.concat(*[placed(i, wide) for _, i, wide in patterns]).alias("hits"))


def _side(char: Column) -> Column:
    """What stands next to a find: nothing, a space, a letter or digit, a quote or sign of code, or another mark."""
    return (F.when(F.coalesce(char, F.lit("")) == "", 0).when(char.rlike(r"\s"), 1).when(char.rlike(r"(?U)\w"), 2)
            .when(char.rlike(r"[\"'`=/#&\\]"), 3).otherwise(4))


def _vote(kinds: list[Column]) -> Column:
    """The vote made by the labeler of the find's own kind."""
    return F.coalesce(*[F.when(F.col("kind") == i, vote) for i, vote in enumerate(kinds)])


def candidates(hits: DataFrame) -> DataFrame:
    """One row per find of ``hits`` (row, hits), with its place in the text, votes (1, 0 or -1 for none) and surroundings.

    A wide find that overlaps an accepted one of a strict pattern is left out.
    """
    text, before = F.col("text"), F.col("before")
    order = Window.partitionBy("row", "kind", "wide").orderBy("place")
    end = F.sum(F.col("gap") + F.length("text")).over(order)
    spans = hits.select("row", F.inline("hits")).withColumn("end", end).withColumn("start", F.col("end") - F.length("text"))
    accepted = ~F.col("wide") & _vote([_accepted(kind.name, text) for kind in KINDS])
    votes = {
        "form": _vote([(accepted | (F.col("wide") & text.rlike(kind.form))).cast("int") for kind in KINDS]),
        "listed": _vote([text.rlike(kind.listed).cast("int") for kind in KINDS]),
        "context": _vote([F.when(before.rlike(f"(?i){kind.context}"), 1).when(before.rlike(OTHER), 0).otherwise(-1) for kind in KINDS]),
    }
    spans = spans.select("row", "kind", "start", "end", F.col("wide").cast("int").alias("wide"), accepted.alias("base"),
                         *[vote.alias(name) for name, vote in votes.items()],
                         _side(F.right(before, F.lit(1))).alias("left"), _side(F.col("after")).alias("right"))
    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("end")).rowsBetween(Window.unboundedPreceding, 0)
    overlaps = ((F.max(F.when(F.col("base"), F.col("end"))).over(earlier) > F.col("start"))
                | (F.min(F.when(F.col("base"), F.col("start"))).over(later) < F.col("end")))
    return spans.withColumn("overlaps", F.coalesce(overlaps, F.lit(False))).filter("wide = 0 or not overlaps").drop("overlaps")


def likelihoods(groups: list[Row]) -> list[float]:
    """For each group of finds of one kind (their votes, and how many: ``n``), how likely they are personal data.

    Expectation maximisation for labelers that err independently. Each has one rate of being right
    about personal data and one about other text; votes of -1 say nothing.
    """
    total = sum(g.n for g in groups)
    share, rates = 0.5, {name: (RIGHT, RIGHT) for name in LABELERS}
    likely = []
    for _ in range(ROUNDS):
        likely = []
        for g in groups:
            votes = [(g[name], rates[name]) for name in LABELERS if g[name] >= 0]
            yes = share * prod(r if vote else 1 - r for vote, (r, _) in votes)
            no = (1 - share) * prod(1 - r if vote else r for vote, (_, r) in votes)
            likely.append(yes / (yes + no))
        share = (sum(p * g.n for p, g in zip(likely, groups, strict=True)) + WEIGHT / 2) / (total + WEIGHT)
        for name in LABELERS:
            of_yes, of_no = [[(w * g.n, g[name] == right) for w, g in zip(weights, groups, strict=True) if g[name] >= 0]
                             for right, weights in ((1, likely), (0, [1 - p for p in likely]))]
            rates[name] = tuple((sum(w for w, hit in part if hit) + RIGHT * WEIGHT) / (sum(w for w, _ in part) + WEIGHT) for part in (of_yes, of_no))
    return likely


def fit_spans(found: DataFrame) -> tuple[dict[int, float], dict[str, float]]:
    """A naive Bayes classifier of finds, as log-odds per kind and per value of a feature.

    What is gathered are counts per combination of votes and surroundings, a few
    hundred at most, whatever the size of the corpus.
    """
    groups = found.groupBy("kind", *FEATURES).agg(F.count("*").alias("n")).orderBy("kind", *FEATURES).collect()
    start, odds = {}, {}
    for kind in range(len(KINDS)):
        mine = [g for g in groups if g.kind == kind]
        likely = likelihoods(mine)
        yes = sum(p * g.n for p, g in zip(likely, mine, strict=True)) + 1
        no = sum((1 - p) * g.n for p, g in zip(likely, mine, strict=True)) + 1
        start[kind] = log(yes / no)
        for name in FEATURES:
            for value in {g[name] for g in mine}:
                with_it = [(p * g.n, (1 - p) * g.n) for p, g in zip(likely, mine, strict=True) if g[name] == value]
                odds[f"{kind} {name} {value}"] = log((sum(a for a, _ in with_it) + 1) / (yes + 1)) - log((sum(b for _, b in with_it) + 1) / (no + 1))
    return start, odds


def _probability(start: dict[int, float], odds: dict[str, float]) -> Column:
    """The classifier's probability that a find is personal data."""
    def table(values: dict) -> Column:
        return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])

    parts = [F.coalesce(F.try_element_at(table(odds), F.concat_ws(" ", "kind", F.lit(name), name)), F.lit(0.0)) for name in FEATURES] if odds else []
    return 1 / (1 + F.exp(-reduce(Column.__add__, parts, F.element_at(table(start), F.col("kind")))))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every whole text.

    Returns a row per document with its id and ``spans``, an array of ``kind`` (email, ip,
    card or phone), ``start`` and ``end`` (in code points, end exclusive), ``base`` (found by a
    strict pattern) and ``probability``, ordered by kind as listed, then start. Strict
    finds are always in; of the others those with a probability of 0.9 or more.

    A null or empty text has no spans. Repeated rows and ids give a row each, other
    columns are ignored, and an empty table gives no row. Texts are read once; only
    finds are sorted and counted, and a document's finds are the most that one task holds.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    hits = stored(_finds(texts, F.col("text")), "finds")
    found = stored(candidates(hits.filter("size(hits) > 0")), "candidates")
    probability = _probability(*fit_spans(found))
    kept = found.filter(F.col("base") | ((F.col("wide") == 1) & (probability >= LEAST)))
    spans = kept.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end", "base", probability.alias("probability")))).alias("spans"))
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    named = F.transform(F.coalesce("spans", F.array()), lambda s: s.withField("kind", F.element_at(names, s["kind"] + 1)))
    return hits.select("row", "id").join(spans, "row", "left").select(F.col("id").alias(id_col), named.alias("spans"))
