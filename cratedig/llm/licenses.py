"""Licence statements in documents, found by ordered signature rules.

A text is reduced to its lower-cased words, one space apart.  Each rule is a regular
expression over such text with keywords that must occur before the expression is
tried, a label and a rank.  The rules come from hand-written name patterns of the
licence families, each put into the phrasings in ``PHRASINGS``.  Where detections overlap, one whose
words lie inside another's gives way, unless it has the better rank; with
equal words the better rank stays.

Everything is one pass of SQL functions over the documents, without a shuffle.
NULL and empty texts have no words and no licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases whose every place is reported, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label, the keywords (one of them is in every statement of the licence), and the ways to write its name.
FAMILIES = [
    ("mit", " mit | expat ", "mit|expat"),
    ("mit-0", " mit ", "mit 0|mit no attribution"),
    ("x11", " x11 | x consortium ", "x11|x consortium"),
    ("apache-1", " apache ", "apache(?: software)?(?: licen[sc]e)?(?: version)? 1(?: [01])?"),
    ("apache-2", " apache", "apache(?: software)?(?: licen[sc]e)?(?: version)? 2(?: 0)?|apache2"),
    ("bsd-0", "bsd ", "0bsd|bsd zero clause|zero clause bsd"),
    ("bsd-2", "bsd ", "bsd 2(?: clause)?|2 clause bsd|two clause bsd|simplified bsd|freebsd"),
    ("bsd-3", "bsd ", "bsd 3(?: clause)?|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd"),
    ("bsd-4", "bsd ", "bsd 4(?: clause)?|4 clause bsd|original bsd"),
    ("gpl-1", " gpl| general public ", "(?:gnu )?(?:gpl|general public licen[sc]e)(?: gpl)?(?: version| v)? ?(?:v)?1(?: 0)?"),
    ("gpl-2", " gpl| general public ", "(?:gnu )?(?:gpl|general public licen[sc]e)(?: gpl)?(?: version| v)? ?(?:v)?2(?: 0)?"),
    ("gpl-3", " gpl| general public ", "(?:gnu )?(?:gpl|general public licen[sc]e)(?: gpl)?(?: version| v)? ?(?:v)?3(?: 0)?"),
    ("gpl", " gpl | general public ", "gnu gpl|gpl|gnu general public licen[sc]e"),
    ("lgpl-2", " lgpl| general public ", "(?:gnu )?(?:lgpl|(?:library|lesser) general public licen[sc]e)(?: version| v)? ?(?:v)?2(?: [01])?"),
    ("lgpl-3", " lgpl| general public ", "(?:gnu )?(?:lgpl|lesser general public licen[sc]e)(?: version| v)? ?(?:v)?3(?: 0)?"),
    ("lgpl", " lgpl | general public ", "gnu lgpl|lgpl|gnu (?:library|lesser) general public licen[sc]e"),
    ("agpl-3", " agpl| affero ", "(?:gnu )?(?:agpl|affero general public licen[sc]e)(?: version| v)? ?(?:v)?3(?: 0)?"),
    ("agpl", " agpl | affero ", "gnu agpl|agpl|(?:gnu )?affero general public licen[sc]e"),
    ("gfdl", " gfdl | free documentation ", "gfdl|gnu free documentation licen[sc]e(?: version 1(?: [123])?)?"),
    ("mpl-1", " mpl | mozilla ", "(?:mozilla public licen[sc]e|mpl)(?: version)? 1(?: [01])?"),
    ("mpl-2", " mpl | mozilla ", "(?:mozilla public licen[sc]e|mpl)(?: version)? 2(?: 0)?"),
    ("epl-1", " epl | eclipse ", "(?:eclipse public licen[sc]e|epl)(?: version| v)? 1(?: 0)?"),
    ("epl-2", " epl | eclipse ", "(?:eclipse public licen[sc]e|epl)(?: version| v)? 2(?: 0)?"),
    ("eupl", " eupl | european union ", "european union public licen[sc]e(?: version 1(?: [012])?)?|eupl(?: 1 [012])?"),
    ("cddl", " cddl | common development ", "common development and distribution licen[sc]e(?: version)?(?: 1 [01])?|cddl(?: 1 [01])?"),
    ("cpl", " common public ", "common public licen[sc]e(?: version)?(?: 1 0)?"),
    ("artistic-1", " artistic ", "artistic licen[sc]e(?: version)? 1(?: 0)?|artistic 1 0"),
    ("artistic-2", " artistic ", "artistic licen[sc]e(?: version)? 2(?: 0)?|artistic 2 0"),
    ("isc", " isc ", "isc"),
    ("zlib", " zlib ", "zlib|zlib libpng"),
    ("libpng", " libpng ", "libpng(?: version)?(?: 2)?"),
    ("unlicense", " unlicense ", "(?:the )?unlicense"),
    ("wtfpl", " wtfpl | do what ", "wtfpl|do what the fuck you want to public licen[sc]e"),
    ("boost", " boost | bsl ", "boost software licen[sc]e(?: version)?(?: 1 0)?|bsl 1 0"),
    ("python", " psf | python ", "(?:psf|python software foundation|python)(?: licen[sc]e)(?: version)?(?: 2)?"),
    ("php", " php ", "php(?: licen[sc]e)?(?: version)? 3(?: 0[01]?)?"),
    ("ruby", " ruby ", "ruby"),
    ("openssl", " openssl ", "openssl"),
    ("postgresql", " postgresql ", "postgresql"),
    ("ofl", " ofl | open font ", "(?:sil )?open font licen[sc]e(?: version)?(?: 1 [01])?|ofl(?: 1 [01])?"),
    ("odbl", " odbl | open database ", "open database licen[sc]e|odbl(?: 1 0)?"),
    ("odc-by", " odc by | open data ", "open data commons attribution licen[sc]e|odc by(?: 1 0)?"),
    ("pddl", " pddl | public domain ", "public domain dedication and licen[sc]e|pddl(?: 1 0)?"),
    ("cc0", " cc0 | cc zero | creative commons ", "cc0(?: 1 0)?(?: universal)?|cc zero|creative commons zero"),
    ("cc-by", " cc by | cc attribution | creative commons ", "(?:cc|creative commons) (?:by|attribution)(?: [1-4] [05])?"),
    ("cc-by-sa", " cc by | cc attribution | creative commons ", "(?:cc|creative commons) (?:by sa|attribution share ?alike)(?: [1-4] [05])?"),
    ("cc-by-nc", " cc by | cc attribution | creative commons ", "(?:cc|creative commons) (?:by nc|attribution non ?commercial)(?: [1-4] [05])?"),
    ("cc-by-nd", " cc by | cc attribution | creative commons ", "(?:cc|creative commons) (?:by nd|attribution no ?deriv(?:ative)?s?)(?: [1-4] [05])?"),
    ("cc-by-nc-sa", " cc by | cc attribution | creative commons ", "(?:cc|creative commons) (?:by nc sa|attribution non ?commercial share ?alike)(?: [1-4] [05])?"),
    ("cc-by-nc-nd", " cc by | cc attribution | creative commons ", "(?:cc|creative commons) (?:by nc nd|attribution non ?commercial no ?deriv(?:ative)?s?)(?: [1-4] [05])?"),
]

#: Phrasing around a name, a word it always has, and its rank (1 is best).
PHRASINGS = [
    ("spdx license identifier (?:{name})(?: only| or later)?", "spdx", 1),
    ("(?:licen[sc]ed|released|distributed|published|provided|available) under (?:the |an? )?(?:terms of )?(?:the )?"
     "(?:{name})(?: licen[sc]e)?", "under", 1),
    ("subject to (?:the )?(?:terms (?:and conditions )?of )?(?:the )?(?:{name})(?: licen[sc]e)?", "subject", 1),
    ("governed by (?:the )?(?:terms of )?(?:the )?(?:{name})(?: licen[sc]e)?", "governed", 1),
    ("under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?(?:{name}) licen[sc]e", "under", 2),
    ("licen[sc]e (?:is )?(?:the )?(?:{name})(?: licen[sc]e)?", "licen", 2),
    ("(?:the )?(?:{name}) licen[sc]e", "licen", 3),
]

#: Confidence in a detection by rank.
CONFIDENCE = {1: 1.0, 2: 0.8, 3: 0.5}

#: One of these begins a word of every statement.
_GATE = (" licen", " spdx ", " under ", " subject to ", " governed by ")


def signature_rules(name: str, label: str) -> list[tuple[str, str, int, str]]:
    """The rules of one licence: the phrasing's word, the expression, rank and label."""
    return [(f" {word}", f" ({phrase.format(name=name)})(?= )", rank, label) for phrase, word, rank in PHRASINGS]


def spaced_words(text: Column) -> Column:
    """The lower-cased words with one space before, between and behind; one space if there are none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.regexp_replace(F.concat(F.lit(" "), lowered, F.lit(" ")), _SEPARATORS, " ")


def word_count(spaced: Column) -> Column:
    return (F.char_length(spaced) - F.char_length(F.replace(spaced, F.lit(" "), F.lit(""))) - 1).cast("bigint")


def places(spaced: Column, expression: Column) -> Column:
    """First and last word of each match: the matches are marked, then the marked words' numbers are taken."""
    marked = F.split(F.btrim(F.regexp_replace(spaced, expression, F.lit(" \x01$1\x02"))), " ")
    numbered = F.transform(marked, lambda word, i: F.struct(word.alias("word"), i.alias("i")))
    first = F.transform(F.filter(numbered, lambda w: F.startswith(w["word"], F.lit("\x01"))), lambda w: w["i"])
    last = F.transform(F.filter(numbered, lambda w: F.endswith(w["word"], F.lit("\x02"))), lambda w: w["i"])
    return F.arrays_zip(first.alias("first"), last.alias("last"))


def _phrase_places(spaced: Column) -> Column:
    """First word and label of every place of every phrase."""
    def of(phrase: str, label: str) -> Column:
        found = F.transform(places(spaced, F.lit(f" ({phrase})(?= )")),
                            lambda p: F.struct(p["first"].cast("bigint").alias("first"), F.lit(label).alias("label")))
        return F.when(F.contains(spaced, F.lit(f" {phrase} ")), found).otherwise(
            F.array().cast("array<struct<first: bigint, label: string>>"))

    return F.concat(*[of(phrase, label) for phrase, label in PHRASES.items()])


def _detections(spaced: Column) -> Column:
    """All matches of all rules whose words occur, first by start, then longest, then best rank."""
    families = F.array(*[F.struct(
        F.array(*[F.lit(keyword) for keyword in keywords.split("|")]).alias("keywords"),
        F.array(*[F.struct(F.lit(word).alias("word"), F.lit(expression).alias("expression"), F.lit(rank).alias("rank"),
                           F.lit(label).alias("label"))
                  for word, expression, rank, label in signature_rules(name, label)]).alias("rules"))
        for label, keywords, name in FAMILIES])
    named = F.filter(families, lambda f: F.exists(f["keywords"], lambda keyword: F.contains(spaced, keyword)))
    # Numbering the words of a text costs far more than a search in it, so only rules that match get there.
    matching = F.filter(F.flatten(F.transform(named, lambda f: f["rules"])),
                        lambda r: F.contains(spaced, r["word"]) & F.rlike(spaced, r["expression"]))
    return F.array_sort(F.flatten(F.transform(matching, lambda r: F.transform(
        places(spaced, r["expression"]),
        lambda p: F.struct(p["first"].alias("first"), (-p["last"]).alias("minus_last"), r["rank"].alias("rank"),
                           r["label"].alias("label"))))))


def _resolved(detections: Column) -> Column:
    """Labels of the detections that no better one contains, and the confidence in the best of them."""
    nothing = F.lit(-1)
    start = F.struct(*[nothing.alias(f"reach{r}") for r in CONFIDENCE], F.lit(9).alias("rank"),
                     F.array().cast("array<string>").alias("labels"))

    def step(state: Column, d: Column) -> Column:
        last = -d["minus_last"]
        covered = F.greatest(*[F.when(d["rank"] >= r, state[f"reach{r}"]).otherwise(nothing) for r in CONFIDENCE]) >= last
        kept = F.struct(
            *[F.when(d["rank"] == r, F.greatest(state[f"reach{r}"], last)).otherwise(state[f"reach{r}"]).alias(f"reach{r}")
              for r in CONFIDENCE],
            F.least(state["rank"], d["rank"]).alias("rank"), F.array_union(state["labels"], F.array(d["label"])).alias("labels"))
        return F.when(covered, state).otherwise(kept)

    def finish(state: Column) -> Column:
        score = F.lit(0.0)
        for rank, confidence in CONFIDENCE.items():
            score = F.when(state["rank"] == rank, F.lit(confidence)).otherwise(score)
        return F.struct(score.alias("score"), state["labels"].alias("labels"))

    return F.aggregate(detections, start, step, finish)


def license_scan(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, the phrase places, the labels of all detections and a confidence score."""
    rows = docs.select("doc_id", spaced_words(F.col("text")).alias("spaced"))
    spaced = F.col("spaced")
    gate = F.lit(False)
    for sign in _GATE:
        gate = gate | F.contains(spaced, F.lit(sign))
    rows = rows.select("doc_id", word_count(spaced).alias("n_words"), _phrase_places(spaced).alias("base_places"),
                       F.when(gate, _resolved(_detections(spaced))).alias("found"))
    base = F.array_sort(F.array_distinct(F.transform("base_places", lambda p: p["label"])))
    rows = rows.withColumn("base_labels", base)
    own = F.coalesce("found.labels", F.array().cast("array<string>"))
    return rows.select("doc_id", "n_words", "base_places", "base_labels",
                       F.array_sort(F.array_union("base_labels", own)).alias("labels"),
                       F.greatest(F.coalesce("found.score", F.lit(0.0)), F.when(F.size("base_labels") > 0, F.lit(0.8)).otherwise(F.lit(0.0))).alias("score"))
