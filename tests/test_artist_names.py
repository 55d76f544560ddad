from collections import defaultdict
from itertools import combinations_with_replacement

import pytest
import regex

from comparing import duck, sf_dir
from tunegraph.plans.artist_names import artist_name_near_matches, near_matches


def edits(a, b):
    """0 for equal texts, 1 for texts one character apart, else None."""
    if a == b:
        return 0
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return 1 if len(b) - len(a) < 2 and (a[i + 1:] if len(a) == len(b) else a[i:]) == b[i + 1:] else None


def compared_with_all(rows):
    artists = defaultdict(set)
    for artist, name in rows:
        key = regex.sub(r"\p{White_Space}+", " ", (name or "").lower()).strip(" ")
        if artist is not None and key:
            artists[key].add(artist)
    found = set()
    for a, b in combinations_with_replacement(sorted(artists), 2):
        if abs(len(a) - len(b)) < 2 and len(artists[a] | artists[b]) > 1 and (n := edits(a, b)) is not None:
            found.add((a, b, n, len(artists[a]), len(artists[b]), len(artists[a] | artists[b])))
    return found


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_names_of_the_catalogue(spark, sf):
    got = [tuple(r) for r in artist_name_near_matches(spark, sf_dir(sf)).collect()]
    rows = duck(sf_dir(sf)).sql("SELECT DISTINCT artist_id, artist_name FROM song_info").fetchall()
    assert set(got) == compared_with_all(rows) and len(got) == len(set(got))


def test_slips_of_every_kind(spark):
    # made-up names: repeated letters, other scripts, blanks, one artist with two spellings, a very long name
    names = ["Aab", "ab", "aaab", "AAB ", "abc", "a bc", "a  bc", "", " \t", None, "x", "y", "é", "e", "İz", "i̇z", "😀", "😀😀",
             "long " * 300, "long " * 299 + "lung", "ΟΔΟΣ", "οδος", "b", "ba"]
    rows = [(f"A{i}", n) for i, n in enumerate(names)] + [("A0", "Aabb"), ("Z", "solo act"), ("Z", "solo acts"), (None, "x"), ("A1", "ab")]
    got = [tuple(r) for r in near_matches(spark.createDataFrame(rows, "artist_id string, artist_name string")).collect()]
    assert set(got) == compared_with_all(rows) and len(got) == len(set(got))
