"""Compare matching with brute-force Python implementations, on inputs with many near misses."""

import random
from datetime import date, timedelta
from itertools import combinations, pairwise

import pytest

from jobtide.matching.employers import group_aliases
from jobtide.matching.places import roll_up_places
from jobtide.matching.reposts import find_reposts
from jobtide.matching.titles import (
    generate_candidate_pairs,
    assign_title_ids,
    find_similar_titles,
)
from jobtide.matching.vacancies import group_vacancies
from jobtide.operators.cleaning import clean_postings
from tests.rows import make_df, posting, collect_sorted_tuples


def make_postings_df(spark, column, values):
    return make_df(
        spark,
        "job_postings",
        [posting(ad_id, **{column: value}) for ad_id, value in enumerate(values)],
    )


def day(offset):
    return date(2024, 1, 1) + timedelta(days=offset)


@pytest.mark.parametrize("rows_per_block", [2, 1000])
def test_repost_chain_breaks_when_gap_exceeds_thirty_days(spark, rows_per_block):
    postings = [
        posting(ad_id, posted_at=day(n))
        for ad_id, n in [(9, 0), (3, 30), (4, 30), (5, 60), (6, 91), (8, 92)]
    ]
    postings += [
        posting(7, posted_at=day(91), title=" DATA analyst"),
        posting(1, posted_at=None),
    ]
    postings += [
        posting(10, company=""),
        posting(11, company=""),
        posting(12, title="Other"),
    ]
    reposts_df = find_reposts(
        make_df(spark, "job_postings", postings), rows_per_block=rows_per_block
    )
    assert collect_sorted_tuples(reposts_df) == [
        (3, 9, 30, 9, 1),
        (4, 3, 0, 9, 2),
        (5, 4, 30, 9, 3),
        (7, 6, 0, 6, 1),
        (8, 7, 1, 6, 2),
    ]


def test_vacancies_are_linked_transitively_by_url_and_text(spark):
    postings = [
        posting(5, title="A", url="page?x", posted_at=None),
        posting(4, title="B", url=" page#y", posted_at=day(0)),
        posting(3, title="b", posted_at=day(30)),
        posting(2, title="B", posted_at=day(61), url="?x"),
        posting(1, title="C", posted_at=None, url="?x"),
    ]
    assert collect_sorted_tuples(
        group_vacancies(make_df(spark, "job_postings", postings))
    ) == [
        (1, 1, 1, None),
        (2, 2, 1, day(61)),
        *((ad_id, 3, 3, day(0)) for ad_id in (3, 4, 5)),
    ]


def test_employer_aliases_are_connected_components_at_edit_distance_one(spark):
    def is_one_edit_apart(shorter, longer):
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = random.Random(11)
    names = sorted(
        {"".join(rng.choices("aè", k=rng.randint(7, 11))) for _ in range(150)}, key=len
    )
    groups = {name: {name} for name in names}
    for a, b in combinations(names, 2):
        if len(a) >= 8 and is_one_edit_apart(a, b):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)

    aliases_df = group_aliases(
        clean_postings(make_postings_df(spark, "company", names))
    )
    assert collect_sorted_tuples(aliases_df) == sorted(
        (name, 1, min(group), len(group), len(group)) for name, group in groups.items()
    )


@pytest.mark.parametrize("partners_per_shard", [2, 500])
def test_similar_titles_match_brute_force_across_title_lengths(
    spark, partners_per_shard
):
    rng = random.Random(13)
    vocabulary = [f"w{word_id}" for word_id in range(70)]
    titles = {"b a", "a b", "a a b"}
    for size in [*range(1, 26), 40, 55]:
        word_pool = rng.sample(vocabulary, size + size // 6 + 1)
        titles |= {
            " ".join(
                rng.sample(word_pool, rng.randint(size - size // 6, len(word_pool)))
            )
            for _ in range(20)
        }

    def jaccard(a, b):
        return len(set(a.split()) & set(b.split())) / len(
            set(a.split()) | set(b.split())
        )

    expected = [
        ("Acme", a, b, jaccard(a, b))
        for a, b in combinations(sorted(titles), 2)
        if jaccard(a, b) >= 0.8
    ]
    cleaned_df = clean_postings(
        make_postings_df(spark, "title", [*titles, "!", "?", None])
    )
    assert (
        collect_sorted_tuples(find_similar_titles(cleaned_df, partners_per_shard))
        == expected
    )


@pytest.mark.parametrize(
    "boilerplate, vocabulary, per_title", [(0, 100, 0.1), (12, 3_000, 10)]
)
def test_long_titles_with_common_words_generate_few_candidate_pairs(
    spark, boilerplate, vocabulary, per_title
):
    rng = random.Random(17)
    word_id_lists = (
        [*range(-boilerplate, 0), *rng.sample(range(vocabulary), 16 - boilerplate)]
        for _ in range(4_000)
    )
    titles = [
        " ".join(f"w{word_id + boilerplate}" for word_id in word_ids)
        for word_ids in word_id_lists
    ]
    candidates_df = generate_candidate_pairs(
        assign_title_ids(clean_postings(make_postings_df(spark, "title", titles)))
    )
    assert candidates_df.count() < per_title * len(titles)


def test_place_rollup_handles_deep_hierarchies_and_cycles(spark):
    parents = dict(pairwise(f"p{i}" for i in range(40))) | {
        "p39": "p30",
        "twig": "p33",
        "leaf": "top",
    }
    paths = {}
    for place in [*parents, "top"]:
        path = paths[place] = [place]
        while parents.get(path[-1], place) not in path:
            path.append(parents[path[-1]])

    rollup_df = roll_up_places(
        make_postings_df(spark, "location", map(", ".join, parents.items()))
    )
    assert collect_sorted_tuples(
        rollup_df, "place", "root", "depth", "total_postings"
    ) == sorted(
        (
            place,
            path[-1],
            len(path) - 1,
            sum(place in paths[other] for other in parents),
        )
        for place, path in paths.items()
    )
