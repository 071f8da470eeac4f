"""Recognise whole licence texts whatever their case, punctuation, line breaks or copyright notices.

A notice ends with a holder's name, and running text does not show where a
name ends.  The known licences do: a name ends where the first words of one of
them follow, or the words after a notice of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrotally.llm.tables import broadcast_ids, stored

#: Spellings that mean the same in licence texts, after punctuation is gone.
EQUIVALENT = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "organisation": "organization",
    "favour": "favor",
    "merchantibility": "merchantability",
    "fulfilment": "fulfillment",
    "acknowledgement": "acknowledgment",
    "judgement": "judgment",
    "non commercial": "noncommercial",
    "copyright owner": "copyright holder",
    "https": "http",
}
SIGN = r"(?:\(c\)|©)"
YEAR = r"[\[<{(]?\b(?:(?:19|20)\d\d|yyyy|year)\b[\]>})]?"
YEARS = rf"{YEAR}(?:\s*[-–,]\s*(?:{YEAR}|present\b))*"
#: How a notice starts: "copyright" with a sign or a year, or a sign with a year.
NOTICE = rf"(?i)(?:\bcopyright\s*{SIGN}(?:\s*{YEARS})?|\bcopyright\s+{YEARS}|{SIGN}\s*{YEARS})"
RESERVED = r"(?i)\ball\s+rights\s+reserved\b\.?"
#: How many words a notice may have after its year, and how many one that runs on into a known licence.
NOTICE_WORDS = 50
RUNNING_WORDS = 12
#: A notice that ends with its line.
NOTICE_LINE = rf"(?m){NOTICE}\S*(?:[^\S\n]+\S+){{0,{RUNNING_WORDS}}}?[^\S\n]*$"
MARK = "copyrightnotice"
GAP = "copyrightline"
OPENING = 8  # words that show where a licence begins


def canonical(texts: DataFrame) -> DataFrame:
    """Add ``words`` to ``texts``: lower case, without punctuation, in one spelling, ``MARK`` for the start of a notice."""
    marked = F.regexp_replace(F.regexp_replace(F.coalesce("text", F.lit("")), RESERVED, " "), NOTICE, f" {MARK} ")
    spelled = F.col("words")
    for spelling, usual in EQUIVALENT.items():
        spelled = F.regexp_replace(spelled, rf"\b{spelling}\b", usual)
    either = "|".join(EQUIVALENT)
    return texts.withColumn("words", F.trim(F.regexp_replace(F.lower(marked), r"[^\p{L}\p{N}]+", " "))).withColumn(
        "words", F.when(F.col("words").rlike(rf"\b({either})\b"), spelled).otherwise(F.col("words")))


def opening(words: Column, at: Column) -> Column:
    return F.xxhash64(F.array_join(F.slice(words, at, OPENING), " "))


def known_licenses(licenses: DataFrame) -> DataFrame:
    """(license_id, digest, openings) of every licence without its notices, for each length that a running notice can have."""
    lines = licenses.where("license_id is not null").select(
        "license_id", F.regexp_replace("text", NOTICE_LINE, f" {GAP} ").alias("text"))
    lengths = F.when(F.col("words").contains(MARK), F.sequence(F.lit(0), F.lit(RUNNING_WORDS))).otherwise(F.array(F.lit(0)))
    name = F.concat(F.lit(rf"\b{MARK}\b(?: (?!{MARK}\b)\S+){{0,"), F.col("length").cast("string"), F.lit("}"))
    ways = canonical(lines).select("license_id", "words", F.explode(lengths).alias("length")).select(
        "license_id", F.split(F.regexp_replace("words", name, F.lit(GAP)), rf"\b{GAP}\b").alias("parts"))
    parts = F.filter(F.transform("parts", lambda p: F.trim(p)), lambda p: p != "")
    return ways.select("license_id", parts.alias("parts")).where("size(parts) > 0").select(
        "license_id", F.sha2(F.array_join("parts", " "), 256).alias("digest"),
        F.concat(  # a text can have its own notices at the same places or elsewhere
            F.transform("parts", lambda p: opening(F.split(p, " "), F.lit(1))),
            F.transform("parts", lambda p, k: opening(F.split(F.array_join(F.slice("parts", k + 1, F.size("parts")), " "), " "), F.lit(1))),
        ).alias("openings"))


def without_notices(noticed: DataFrame, openings: DataFrame) -> DataFrame:
    """(digest, rest) of ``noticed`` (digest, parts): a digest of what is left without notices.

    Every part but the first starts with a name.  What follows it starts with
    one of the ``openings``; a part without any is all name.  Texts with longer
    notices than ``NOTICE_WORDS`` are left out.
    """
    after = noticed.select("digest", F.posexplode("parts").alias("part", "text")).where("part > 0").select(
        "digest", "part", F.split("text", " ").alias("words")).dropDuplicates(["digest", "part"])
    places = after.select("digest", "part", F.size("words").alias("n"), F.posexplode(F.transform(
        F.sequence(F.lit(1), F.least(F.size("words"), F.lit(NOTICE_WORDS + 1))), lambda at: opening(F.col("words"), at))).alias("at", "opening"))
    found = places.join(broadcast_ids(openings), "opening", "left_semi").groupBy(
        "digest", "part").agg(F.min("at").alias("at"))
    kept = after.join(found, ["digest", "part"], "left").select(
        "digest", "part", F.when(F.col("at").isNotNull(), F.array_join(F.slice("words", F.col("at") + 1, F.size("words")), " "))
        .when(F.size("words") <= NOTICE_WORDS, "").alias("text"))
    first = noticed.dropDuplicates(["digest"]).select("digest", F.lit(0).alias("part"), F.trim(F.get("parts", F.lit(0))).alias("text"))
    return kept.union(first).groupBy("digest").agg(
        F.bool_and(F.col("text").isNotNull()).alias("short"), F.array_sort(F.collect_list(F.struct("part", "text"))).alias("parts")).where("short").select(
        "digest", F.sha2(F.array_join(F.filter(F.transform("parts", lambda p: p["text"]), lambda t: t != ""), " "), 256).alias("rest"))


def find_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """(doc_id, license_id) for every row of ``docs``; null unless its whole text is a known licence.

    ``licenses`` has license_id and text.  Of licences with the same canonical
    text, the smallest id counts.  A licence's own notices should end with
    their line: where one runs on into the text, up to ``RUNNING_WORDS`` words
    after it may count as the name, and texts that lack them match too.  Texts
    without a letter or digit, null and empty ones never match.
    """
    ways = stored(known_licenses(licenses), "licenses")
    known = ways.groupBy("digest").agg(F.min("license_id").alias("license_id"))
    openings = stored(ways.select(F.explode("openings").alias("opening")).distinct(), "openings")
    texts = canonical(docs.select("doc_id", "text")).select(
        "doc_id", F.sha2("words", 256).alias("digest"),
        F.when(F.col("words").contains(MARK), F.transform(F.split("words", rf"\b{MARK}\b"), lambda p: F.trim(p))).alias("parts"))
    read = stored(texts, "license-readings")
    rest = without_notices(read.where("parts is not null").select("digest", "parts"), openings)
    noticed = rest.join(known.withColumnRenamed("digest", "rest"), "rest").select("digest", "license_id")
    found = stored(known.union(noticed).groupBy("digest").agg(F.min("license_id").alias("license_id")), "found-licenses")
    return read.select("doc_id", "digest").join(broadcast_ids(found, 500_000), "digest", "left").select("doc_id", "license_id")
