"""Secrets in texts: known forms, and strings that only look random.

Passwords and tokens that are assigned, access keys and long hexadecimal
strings are found by their form.  Other long strings go through a battery of
randomness tests:

* code length.  Ordinary identifiers, paths and compounds are made of words, so
  a code for the letter pairs and capitals of such strings writes them in fewer
  bits than their alphabet needs, and a random string in many more.  An ordinary
  string exceeds its alphabet's bits by b with a chance of at most 2^-b, at any
  length, which is its p-value;
* a chi-squared test of uniform use of the alphabet, a runs test and a test of
  serial correlation, which a random string passes.

Among the strings of one document the Benjamini-Hochberg rule then bounds the
share of ordinary strings taken for secrets.

All of it is column expressions; spans are code points, end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecatch.functions.barriers import computed_once

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_ASSIGNED = 12
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
LONG_STRING = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ["assign", "access", "hex", "random"]  # their order where they start together

FALSE_SHARE = 0.001  # expected share of ordinary strings among those taken for random
MOST_CHI_Z = 4.0  # a random string stays within so many deviations in the other tests
MOST_TEST_Z = 3.3
ALPHABETS = [("[a-z]", 26), ("[A-Z]", 26), ("[0-9]", 10), ("[+/_-]", 2)]  # those with a character in the string add up
ALPHABET_BITS = 4  # for which of them do
# Bits for a letter's case after the character before it, in identifiers of source code.
CASE_BITS = [("(?<=[A-Z])[A-Z]", 0.43), ("(?<=[A-Z])[a-z]", 1.95), ("(?<=[a-z])[A-Z]", 5.2), ("(?<=[a-z])[a-z]", 0.04), ("(?<=[0-9+/_-])[A-Z]", 2.2), ("(?<=[0-9+/_-])[a-z]", 0.36)]
# Half bits for a character after another, case aside, in identifiers of source code and words
# of four languages.  A row for each first character and a digit in base 32 for each second
# one; both run through punctuation, a to z and 0 to 9.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0123456789"
PAIR_HALF_BITS = """
b8a7898bb8gea8aa8g968abbekicefikkkkkm cea89ceagaje796eai685adgecklmkmommkln 86gcg6igk8ai4eh7gkaaf7kkgaigigijkijik 96hce7gk59j89eg4em9c6ahlkemklkkmllmmm
67cea4cgd6iiaec6ekbaaagekemilkkkmkmmm 68e98acdebiiab6cce568edeaegmmlkopmqqq 87ede78gf4pi8ge6fo8b99iikdkgiijjikjce 68ede4gc98mgae9aei87aafgmfgnkkoonqqqq
84ceg4iga8lgbea6eiaa7dedogiroliqrmstu cac8a8cahgkg8a46cib87gckeocsooosuquqv b4hcd4gjhbi9fgd8cig6g98fkiikkkkmkmmmk 58fcc3ecf6igcebbckd8caeckfmmmlnmonomp
67eea4egi6li8gg7emga9afjl8msmmoqmnvsu 75afe4ggk8mic8d87lgbeaejgensojoqooqom 88d966c6cakecfb8cic85cceihjsimkqsrstu acca8fackchda84cak6aa8dagkluqoqvvusqv
86fee5cgaaog8eh89l6c8afinamokfkmnoriq ahjifgiikgne7eeghideg1hfkjmmljlkmmngn 86ebc4eae7kcabb7ei888cegkbkumnpssquuu 6ae9f6eg88iccee9aed84aegkcmrmmoooooqs
68ece5eh66oidee8ck8aachfkaeokljpmiqjr eaacc6ccf8oi786c8i786igiaoiqqoissnsms 84gci2ghk6nmf9ecengeegeiciokfgjimhneo 66gde8gf46mgefa7fm8afhigikmmmmipnonmp
69e8e7ekc9ojcaec8gda5gbkbckc9eceeeigi 4abcc8eecbkhaa8a5ic87fgcgggpkkmmqqroq a7cce2iee8geaee9dgeca6ggkecklgmkmkmkm accdgadmmkmlmkkkiokjklml7nm269baacbba
7abeb8dkkilmjiikglghgjiiljm6589996999 4ecbc89igfkigggidkfcfigkgll698898aa8a 6efec8ehhikjdiifgkggghiilkk8848889888 6cbcc7ckhegkggfigjgefggkflk8888888888
8eeee8ckigkjfgghgkgfgiiiekm6788886888 7deee8djigikgiihikhhgiikkkl8888488888 8deee8ejigkjhihhdlhggikkkkk6888878888 4dcee8eiiikjiidigkifgjgkikl7888888888
6cccd7dijikkiigigmiegiikkkk6888888888
""".split()


def _spans(text: Column, pattern: str, kind: str, measured_group: int = 0, least: int = 1) -> Column:
    """Spans of the pattern's matches whose given group is long enough."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(measured_group))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))

    def place(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gaps"])
        end = start + F.length(piece["matches"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), piece["matches"].alias("found"))
        return F.struct(end.alias("at"), F.when(F.length(piece["measured"]) >= least, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    none = F.lit(None).cast("array<struct<start:int,kind:int,end:int,found:string>>")
    start = F.struct(F.lit(0).alias("at"), F.coalesce(none, F.expr("array()").cast("array<struct<start:int,kind:int,end:int,found:string>>")).alias("spans"))
    pieces = F.arrays_zip(gaps.alias("gaps"), matches.alias("matches"), measured.alias("measured"))
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, place, lambda done: done["spans"])).otherwise(start["spans"])


def _tested(span: Column) -> Column:
    """The span with its p-value as an ordinary string; 1 if it fails a test of randomness."""
    text = span["found"]
    size = sum((F.when(text.rlike(form), letters).otherwise(0) for form, letters in ALPHABETS), F.lit(0))
    size = F.when(text.rlike("^[0-9]+$"), 10).when(text.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16).otherwise(size)
    case_bits = sum((F.regexp_count(text, F.lit(form)) * bits for form, bits in CASE_BITS), F.lit(0.0))
    characters = F.regexp_extract_all(text, F.lit("."), F.lit(0))
    facts = F.array(F.struct(text.alias("text"), F.length(text).alias("n"), size.alias("k"), case_bits.alias("case_bits"), characters.alias("characters")))
    half_bits = F.split(F.lit(" ".join(str(int(digit, 32)) for row in PAIR_HALF_BITS for digit in row)), " ").cast("array<int>")

    def numbered(x: Column) -> Column:
        def squared(c: Column) -> Column:
            return F.pow((x["n"] - F.length(F.replace(x["text"], c, F.lit("")))).cast("double"), F.lit(2.0))

        squares = F.aggregate(F.array_distinct(x["characters"]), F.lit(0.0), lambda total, c: total + squared(c))
        mean = F.aggregate(x["characters"], F.lit(0), lambda total, c: total + F.ascii(c)) / x["n"]
        values = F.transform(x["characters"], lambda c: F.struct(F.ascii(c).alias("code"), F.position(F.lower(c), F.lit(SYMBOLS)).alias("symbol")))
        return F.struct(x["n"].alias("n"), x["k"].alias("k"), x["case_bits"].alias("case_bits"), (x["k"] * squares / x["n"] - x["n"]).alias("chi"), mean.alias("mean"), values.alias("values"))

    def stepped(x: Column) -> Column:
        def step(a: Column, b: Column) -> Column:
            pair = F.get(half_bits, a["symbol"] * (len(SYMBOLS) + 1) + b["symbol"])
            return F.struct(pair.alias("half_bits"), ((a["code"] + b["code"]) % 2).alias("turn"), ((a["code"] - x["mean"]) * (b["code"] - x["mean"])).alias("product"))

        steps = F.zip_with(F.slice(x["values"], F.lit(1), x["n"] - 1), F.slice(x["values"], F.lit(2), x["n"] - 1), step)
        spread = F.aggregate(x["values"], F.lit(0.0), lambda total, v: total + (v["code"] - x["mean"]) * (v["code"] - x["mean"]))
        return F.struct(x["n"].alias("n"), x["k"].alias("k"), x["case_bits"].alias("case_bits"), x["chi"].alias("chi"), spread.alias("spread"), steps.alias("steps"))

    def judged(x: Column) -> Column:
        def total(name: str) -> Column:
            return F.aggregate(x["steps"], F.lit(0.0), lambda done, s: done + s[name])

        n, k = x["n"], x["k"]
        excess = total("half_bits") / 2 + x["case_bits"] - (n - 1) * F.log2(k) - ALPHABET_BITS
        chi_z = (x["chi"] - (k - 1)) / F.sqrt(2.0 * (k - 1))
        runs_z = (total("turn") - (n - 1) / 2) / F.sqrt((n - 1) / 4)  # of odd and even codes
        serial_z = F.sqrt(n) * total("product") / F.greatest(x["spread"], F.lit(1e-9))
        random = (chi_z <= MOST_CHI_Z) & (F.abs(runs_z) <= MOST_TEST_Z) & (F.abs(serial_z) <= MOST_TEST_Z)
        return F.when(random, F.least(F.lit(1.0), F.pow(F.lit(2.0), -excess))).otherwise(1.0)

    p = F.transform(F.transform(F.transform(facts, numbered), stepped), judged)[0]
    return F.struct(span["start"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end"), p.alias("p"))


def _cutoff(tested: Column) -> Column:
    """The largest p-value that the Benjamini-Hochberg rule accepts; -1 if none."""
    ordered = F.sort_array(F.transform(tested, lambda x: x["p"]))
    passed = F.filter(ordered, lambda p, i: p <= FALSE_SHARE * (i + 1) / F.size(ordered))
    return F.coalesce(F.array_max(passed), F.lit(-1.0))


def with_secrets(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with ``_spans``: an ordered array of (start, kind, end) in the whole text.

    ``kind`` is a name of ``KINDS``.  Random strings that overlap a span of a
    known form are not listed again.  A null text has no spans.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    known = F.concat(_spans(text, ASSIGNED, "assign", 2, LEAST_ASSIGNED), _spans(text, ACCESS, "access"), _spans(text, HEX, "hex"))
    rows = computed_once(documents.withColumns({"_known": known, "_long": _spans(text, LONG_STRING, "random")}))
    new = F.filter("_long", lambda x: ~F.exists("_known", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    rows = computed_once(rows.withColumn("_long", F.transform(new, _tested)))
    rows = computed_once(rows.withColumn("_cutoff", _cutoff(F.col("_long"))))

    def placed(spans: Column) -> Column:
        return F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))

    ordered = F.sort_array(F.concat(placed(F.col("_known")), placed(F.filter("_long", lambda x: x["p"] <= F.col("_cutoff")))))
    named = F.transform(ordered, lambda x: F.struct(x["start"].alias("start"), F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1).alias("kind"), x["end"].alias("end")))
    return computed_once(rows.withColumn("_spans", named).drop("_known", "_long", "_cutoff"))


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, spans)`` of every document, as ``with_secrets`` finds them."""
    return with_secrets(documents.select(id_column, text_column), text_column).select(id_column, F.col("_spans").alias("spans"))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by a mark."""

    def cut(done: Column, span: Column) -> Column:
        fresh = F.concat(done["text"], F.substr(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mark))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(span["start"] >= done["at"], fresh).otherwise(done["text"]).alias("text"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    cut_out = F.aggregate(spans, begin, cut, lambda done: F.concat(done["text"], F.substr(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cut_out).otherwise(text)


def redact(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents, all columns kept, with every secret in their texts replaced by a mark."""
    name = "_text" if text_column != "_text" else "_whole"
    found = with_secrets(documents, text_column)
    return found.withColumn(name, redacted(F.col(text_column), F.col("_spans"))).select(*[F.col(name).alias(c) if c == text_column else F.col(f"`{c}`") for c in documents.columns])
