"""License notices in texts, found by ordered rules with Spark's own functions.

A rule is tried on a text only if the text has the rule's keyword as a word, so most texts are
read once and no rule runs. Where notices overlap, one that lies inside another of the same or a
better rank is dropped: "GPL version 3" is not also reported as "GPL". The fixed phrases of
`license_rules.PHRASES` are always reported.

Everything happens within a text's own row: nothing is shuffled, whatever the texts share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.license_rules import PHRASES, WORD, bounded, rules

#: How sure a notice is, by its rank; a phrase alone counts as rank 3.
SURENESS = (0.95, 0.8, 0.6)


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _spans(text: Column, rule: Column) -> Column:
    """Each match of one rule: start and end (in characters, from 0), rank and label."""
    between = F.split(text, rule["pattern"], -1)
    found = F.regexp_extract_all(text, rule["pattern"], F.lit(0))
    lengths = F.zip_with(found, F.slice(between, 1, F.greatest(F.size(found), F.lit(1))),
                         lambda m, b: F.struct(F.length(b).alias("before"), F.length(m).alias("own")))
    span = "struct<start:int,back:int,rank:int,label:string>"
    state = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
    return F.aggregate(F.filter(lengths, lambda x: x["own"].isNotNull()), state, lambda s, x: F.struct(
        (s["at"] + x["before"] + x["own"]).alias("at"),
        F.concat(s["spans"], F.array(F.struct(
            (s["at"] + x["before"]).alias("start"),
            (-(s["at"] + x["before"] + x["own"])).alias("back"),
            rule["rank"].alias("rank"), rule["label"].alias("label")))).alias("spans")),
        lambda s: s["spans"])


def _outermost(spans: Column) -> Column:
    """Ranks and labels of the notices that no notice of the same or a better rank contains.

    In order of start, longest first, what contains a notice comes before it, so the furthest end
    seen so far, for each rank, tells whether something does.
    """
    state = F.struct(F.lit(0).alias("end1"), F.lit(0).alias("end2"),
                     F.array().cast("array<struct<rank:int,label:string>>").alias("kept"))

    def step(s: Column, x: Column) -> Column:
        end, first = -x["back"], x["rank"] == 1
        inside = (s["end1"] >= end) | (~first & (s["end2"] >= end))
        return F.struct(
            F.when(first, F.greatest(s["end1"], end)).otherwise(s["end1"]).alias("end1"),
            F.when(first, s["end2"]).otherwise(F.greatest(s["end2"], end)).alias("end2"),
            F.when(inside, s["kept"]).otherwise(F.array_union(
                s["kept"], F.array(F.struct(x["rank"], x["label"])))).alias("kept"))

    return F.aggregate(F.array_sort(spans), state, step, lambda s: s["kept"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """For `docs` (doc_id, text): one row per row, with what its text says about licenses.

    Returns doc_id; n_words; n_phrases, the places of fixed phrases; first_word and last_word,
    the smallest and largest word (from 0) at which one starts, else null; phrase_labels and
    notice_labels, arrays of distinct labels; score, how sure the best of them is (0: none).
    Null counts as an empty text.
    """
    built = rules()
    keywords = sorted({keyword for _, keyword, _, _ in built})
    table = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(keyword).alias("keyword"),
                               F.lit(pattern).alias("pattern"), F.lit(rank).alias("rank"))
                      for label, keyword, pattern, rank in built])
    phrase = bounded("|".join(PHRASES))

    text = F.col("text")
    gated = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text",
        F.regexp_extract_all(F.lower("text"), F.lit(f"{WORD}+"), F.lit(0)).alias("words")).select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"),
        F.array_intersect("words", F.array(*map(F.lit, keywords))).alias("keywords"),
        F.arrays_overlap("words", F.array(F.lit("cc"), F.lit("general"), F.lit("rights"))).alias("maybe"))
    tried = F.filter(table, lambda r: F.array_contains(F.col("keywords"), r["keyword"]))
    notices = F.when(F.size("keywords") > 0, _outermost(
        F.flatten(F.transform(tried, lambda r: _spans(text, r)))))
    scanned = gated.select(
        "doc_id", "n_words", "text", notices.alias("notices"),
        F.when(F.col("maybe"), _count(text, phrase)).otherwise(0).alias("n_phrases"))
    said = F.col("n_phrases") > 0
    before_first = F.split(text, phrase, 2)[0]
    before_last = F.regexp_extract(text, f"(?s)^(.*){phrase}", 1)
    return scanned.select(
        "doc_id", "n_words", "n_phrases",
        F.when(said, _count(before_first, f"{WORD}+")).alias("first_word"),
        F.when(said, _count(before_last, f"{WORD}+")).alias("last_word"),
        F.when(said, F.array_compact(F.array(*[
            F.when(F.rlike(text, F.lit(bounded(words))), F.lit(label))
            for words, label in PHRASES.items()]))).otherwise(F.array().cast("array<string>"))
        .alias("phrase_labels"),
        F.coalesce(F.array_distinct(F.transform("notices", lambda n: n["label"])),
                   F.array().cast("array<string>")).alias("notice_labels"),
        F.element_at(F.array(*map(F.lit, (0.0, *SURENESS[::-1]))), F.greatest(
            F.lit(1), F.when(said, 2).otherwise(1),
            F.coalesce(5 - F.array_min(F.transform("notices", lambda n: n["rank"])), F.lit(1))))
        .alias("score"))
