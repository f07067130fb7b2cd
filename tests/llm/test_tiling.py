"""Greedy string tiling against its definition, and operators on tables with columns of any name."""

from random import Random

import numpy as np
import pytest

from seatlake.llm import decontamination, divergence, fluency, language, mixing, neardup, personal_data, repeats, sharding, simhash
from tests.conftest import assert_same_rows, rows_of_spark


def tiles(text, item, least):
    """Covered words and the longest tile, by trying every length and every pair of places."""
    free_text, free_item, longest = [True] * len(text), [True] * len(item), 0
    for length in range(min(len(text), len(item)), least - 1, -1):
        for j in range(len(item) - length + 1):
            for i in range(len(text) - length + 1):
                if all(free_item[j : j + length]) and all(free_text[i : i + length]) and text[i : i + length] == item[j : j + length]:
                    free_text[i : i + length] = free_item[j : j + length] = [False] * length
                    longest = max(longest, length)
    return free_item.count(False), longest


@pytest.mark.parametrize("least", [1, 2, 5])
def test_tiles_match_the_definition(least):
    random = Random(least)
    for _ in range(150):
        item = [random.randrange(random.choice([2, 9, 40])) for _ in range(random.randrange(1, 40))]
        # A reordered item with other words in between, or unrelated words.
        cut = random.randrange(len(item) + 1)
        text = random.choice([item[cut:] + [99] * random.randrange(3) + item[:cut], [random.randrange(3) for _ in range(30)], item[cut:] * 2])
        got = decontamination.tile(np.array(text, np.uint64), np.array(item, np.uint64), least)
        assert got == tiles(text, item, least)


OPERATORS = {
    "shards": sharding.shard_slots, "languages": language.document_languages, "near duplicates": neardup.link_near_duplicates,
    "personal data": personal_data.find_personal_data, "mix": mixing.mix_sizes, "passages": repeats.repeat_digest,
    "fluency": fluency.score_fluency, "fingerprints": simhash.simhash_groups, "divergence": divergence.source_divergence,
}
#: Names that the operators could give to columns of their own.
TAKEN = "id row size n words part band cell anchor run_id text_key score shard slot term count rank value block fingerprint component_id kept".split()


@pytest.mark.parametrize("name", OPERATORS)
def test_other_columns_change_nothing(spark, odd_docs, name):
    docs = odd_docs.select("doc_id", "text", "lang", "source").where("doc_id != 5 OR doc_id IS NULL")
    clashing = docs.selectExpr("*", *(f"'x' AS {column}" for column in TAKEN))
    assert_same_rows(rows_of_spark(OPERATORS[name](clashing)), rows_of_spark(OPERATORS[name](docs)))
