"""Template families: prompts written from one template, and the values that fill its slots.

Texts from one template share its fixed wording.  Every text looks for its
partners under the run of words that most texts share with it.  The text with
the least id there leads, and the others are aligned with it.  Those that keep
half of their wording form its family, and the rest look again under a run
that fewer texts share, which gets past boilerplate that many templates hold.

The words that the leader has in common with all of its family are the
template.  What lies between them is a slot, and a member's slots hold its own
text there, so template and slots give back every text exactly.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptlake.functions import text as tx
from promptlake.runtime import fresh_dir, write_and_read

# Words in a run that texts are matched by, and the share of both texts' words that a family has in common.
RUN_WORDS = 4
MIN_SHARED = 0.5
# A placeholder, a character of a script written without spaces, or a word, with the white space after it.
WORD = r"(?:\{\{[^{}]*\}\}|[\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]|[^\s{\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]+|\{)\s*|^\s+"


def split_words(text: Column) -> Column:
    """The words of a text, each with the white space after it; joined, they are the text."""
    return F.regexp_extract_all(tx.text_or_empty(text), F.lit(f"(?U){WORD}"), F.lit(0))


def _runs(words: Column) -> Column:
    """A hash of every run of RUN_WORDS words; of all words if there are fewer."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (RUN_WORDS - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, RUN_WORDS))))


def align(left: list[str], right: list[str]) -> list[int]:
    """For every word of `left` the position of its partner in `right`, or -1; partners keep their order.

    Runs that occur once in both texts are anchors.  The longest series of
    anchors in order is kept and grown to both sides while the words agree.
    """
    def once(words: list[str]) -> dict[tuple, int]:
        runs = [tuple(words[i:i + RUN_WORDS]) for i in range(max(1, len(words) - RUN_WORDS + 1))]
        counts = Counter(runs)
        return {run: i for i, run in enumerate(runs) if counts[run] == 1}

    there = once(right)
    anchors = [(i, there[run]) for run, i in once(left).items() if run in there]
    # Longest increasing series: the least end of every length, and each anchor's predecessor.
    ends, tops, before = [], [], []
    for n, (_, j) in enumerate(anchors):
        at = bisect_left(ends, j)
        ends[at:at + 1], tops[at:at + 1] = [j], [n]
        before.append(tops[at - 1] if at else -1)
    series, n = [], tops[-1] if tops else -1
    while n >= 0:
        series.append(anchors[n])
        n = before[n]
    partner, i, j = [-1] * len(left), 0, 0
    for a, b in [*reversed(series), (len(left), len(right))]:
        # Forwards from the last pair, then backwards from the anchor, within the gap between them.
        while i < a and j < b and left[i] == right[j]:
            partner[i] = j
            i, j = i + 1, j + 1
        up, down = a, b
        while up > i and down > j and left[up - 1] == right[down - 1]:
            up, down = up - 1, down - 1
            partner[up] = down
        i, j = max(i, a), max(j, b)
    return partner


def open_places(partner: list[int], size: int) -> list[int]:
    """Where a text of `size` words departs from its leader: 2i + 1 for the leader's word i, 2i for the gap before it."""
    places, last = [], -1
    for i, j in enumerate([*partner, size]):
        if j < 0:
            places += [2 * i, 2 * i + 1]
        else:
            if j != last + 1 or (i and partner[i - 1] < 0):
                places.append(2 * i)
            last = j
    return places


def cut_template(leader: list[str], places: set[int]) -> list[str]:
    """The fixed parts of a template, with a slot between each two; the first and last may be empty."""
    parts, inside = [""], False
    for place in range(2 * len(leader) + 1):
        if place in places:
            if not inside:
                parts.append("")
            inside = True
        elif place % 2:
            parts[-1] += leader[place // 2]
            inside = False
    return parts


def fill_values(leader: list[str], words: list[str], places: set[int]) -> list[str]:
    """What a text of the family has in every slot."""
    partner, values, last, inside = align(leader, words), [], 0, False
    for place in range(2 * len(leader) + 1):
        if place in places:
            inside = True
        elif place % 2:
            j = partner[place // 2]
            if inside:
                values.append("".join(words[last:j]))
            last, inside = j + 1, False
    return values + ["".join(words[last:])] if inside else values


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, leader in zip(batch["words"], batch["leader_words"]):
            partner = align(list(leader), list(text))
            kept = sum(j >= 0 for j in partner)
            alike = kept >= MIN_SHARED * max(len(text), len(leader))
            rows.append((alike, open_places(partner, len(text)) if alike else []))
        yield pd.DataFrame({"id": batch["id"], "family": batch["family"], "alike": [r[0] for r in rows],
                            "places": [r[1] for r in rows]})


def _fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        places = [set(p) for p in batch["places"]]
        yield pd.DataFrame({
            "id": batch["id"], "family": batch["family"], "family_size": batch["family_size"],
            "template": [cut_template(list(w), p) for w, p in zip(batch["leader_words"], places)],
            "slots": [fill_values(list(w), list(t), p) for w, t, p in zip(batch["leader_words"], batch["words"], places)]})


def template_families(records: DataFrame, id_col: str = "id", text_col: str = "content") -> DataFrame:
    """(id, family, family_size, template, slots) of every record; ids are unique.

    `family` is the id of the record that leads it, `template` its fixed parts
    and `slots` what this record has between them: ``fill_template`` puts the
    text together again.  A text without partners is its own family, all of it
    template.  Null counts as the empty text, and empty texts are one family.
    """
    spark = records.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        return write_and_read(df, fresh_dir(spark, name))

    texts = stored(records.select(F.col(id_col).cast("string").alias("id"), split_words(F.col(text_col)).alias("words")),
                   "template_words")
    runs = texts.select("id", F.explode(_runs(F.col("words"))).alias("run"))
    shared = runs.groupBy("run").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    runs = stored(runs.join(shared, "run"), "template_runs")
    words = texts.select(F.col("id").alias("family"), F.col("words").alias("leader_words"))
    members = None
    while True:
        best = runs.groupBy("id").agg(F.max(F.struct("texts", "run")).alias("best"))
        leaders = best.groupBy("best").agg(F.min("id").alias("family"), F.count(F.lit(1)).alias("n"))
        pairs = stored(best.join(leaders.where("n > 1"), "best").where("id <> family").select("id", "family"),
                       "template_pairs")
        compared = stored(pairs.join(texts, "id").join(words, "family").select("id", "family", "words", "leader_words")
                          .mapInPandas(_compare, "id string, family string, alike boolean, places array<int>"),
                          "template_alignments")
        found = compared.where("alike")
        members = found if members is None else members.unionByName(found)
        # A leader with followers is settled; the others go on below the count that misled them.
        settled = found.select(F.explode(F.array("id", "family")).alias("id")).distinct()
        tried = best.select("id", F.col("best.texts").alias("tried"))
        rest = runs.join(settled, "id", "left_anti").join(tried, "id").where("texts < tried").drop("tried")
        runs = stored(rest, "template_runs")
        if runs.isEmpty():
            break
    followers = stored(members, "template_members")
    families = followers.groupBy("family").agg((F.count(F.lit(1)) + 1).alias("family_size"))
    # Places repeat from member to member, so they are reduced before the shuffle.
    places = (followers.select("family", F.explode("places").alias("place")).distinct()
              .groupBy("family").agg(F.collect_list("place").alias("places")))
    everyone = (texts.join(followers.select("id", "family"), "id", "left")
                .withColumn("family", F.coalesce("family", "id")))
    full = (everyone.join(words, "family").join(families, "family", "left").join(places, "family", "left")
            .select("id", "family", F.coalesce("family_size", F.lit(1)).alias("family_size"), "words", "leader_words",
                    F.coalesce("places", F.array().cast("array<int>")).alias("places")))
    return full.mapInPandas(
        _fill, "id string, family string, family_size long, template array<string>, slots array<string>")


def fill_template(template: Column, slots: Column) -> Column:
    """The text that a template gives with these values in its slots."""
    return F.array_join(F.flatten(F.zip_with(template, slots, lambda part, value: F.array(
        part, F.coalesce(value, F.lit(""))))), "")
