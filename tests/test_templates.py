"""Template families: made-up templates are found again, and every text comes back from template and slots."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from promptlake.operators.templates import align, cut_template, fill_template, fill_values, open_places, template_families
from promptlake.plans.corpus import template_families as corpus_families
from promptlake.plans.tables import latest_prompts


def found_families(spark, texts):
    records = spark.createDataFrame(list(texts.items()), "id string, content string")
    found = template_families(records).withColumn("filled", fill_template(F.col("template"), F.col("slots"))).collect()
    assert sorted(r.id for r in found) == sorted(texts)
    assert all(r.filled == (texts[r.id] or "") for r in found)
    return {r.id: r for r in found}


def test_slots_of_a_made_up_template(spark):
    found = found_families(spark, {
        "a": "Write a short note to {{name}} about the late delivery of books.",
        "b": "Write a short note to Ann Lee about the late delivery of tea and cake.",
        "c": "Write a short note to Bo about the late delivery of books.",
        "d": "Nothing here is like the others", "e": None, "f": "", "g": "  ",
        "h": "请为客户写一封关于红茶的短信", "i": "请为客户写一封关于咖啡的短信"})
    assert found["b"].template == ["Write a short note to ", "about the late delivery of ", ""]
    assert found["b"].slots == ["Ann Lee ", "tea and cake."]
    assert [found[i].family for i in "abcdefghi"] == ["a", "a", "a", "d", "e", "e", "g", "h", "h"]
    assert [found[i].family_size for i in "adeh"] == [3, 1, 2, 2]
    assert found["i"].slots == ["咖啡"]


def test_families_behind_shared_boilerplate(spark):
    draw = random.Random(5)
    boilerplate = " ".join(f"rule{i}" for i in range(12))
    bodies = [[f"t{t}w{i}" for i in range(40)] for t in range(12)]
    texts = {}
    for n in range(150):
        words = list(bodies[n % 12])
        words[10], words[30] = f"value{draw.randrange(9)}", " ".join(["more"] * draw.randrange(3))
        texts[f"{n:03}"] = f"{boilerplate} {' '.join(words)}"
    found = found_families(spark, texts)
    assert all(r.family == f"{int(r.id) % 12:03}" for r in found.values())


def test_alignment_gives_back_random_texts():
    draw = random.Random(2)
    for _ in range(3000):
        leader = [draw.choice("abcdefgh") for _ in range(draw.randrange(1, 25))]
        members = [leader]
        for _ in range(3):
            words = list(leader)
            for _ in range(draw.randrange(4)):
                at = draw.randrange(len(words) + 1)
                words[at:at + draw.randrange(3)] = [draw.choice("abxyz") for _ in range(draw.randrange(3))]
            members.append(words)
        places = {p for words in members for p in open_places(align(leader, words), len(words))}
        template = cut_template(leader, places)
        for words in members:
            values = fill_values(leader, words, places)
            assert "".join(a + b for a, b in zip(template, [*values, ""], strict=True)) == "".join(words)


def test_every_prompt_comes_back(spark, tables):
    texts = latest_prompts(spark, tables).select("id", F.coalesce("content", F.lit("")).alias("content"))
    found = corpus_families(spark, tables)
    filled = found.select("id", fill_template(F.col("template"), F.col("slots")).alias("content"))
    assert filled.exceptAll(texts).count() == 0 and texts.exceptAll(filled).count() == 0


def test_no_records(spark):
    assert template_families(spark.createDataFrame([], "id string, content string")).count() == 0
