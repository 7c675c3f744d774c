import pytest

from surgeline.operators.admission import admit_users, flag_registered, ingest_receipts, reject_users

# The 21 glyphs and their categories.
GLYPHS = {
    "😄": "happy", "😊": "happy", "😂": "happy", "😃": "happy", "😁": "happy",
    "😢": "sad", "😞": "sad", "😔": "sad", "😕": "sad", "😟": "sad",
    "🏀": "sports", "⚽": "sports", "🏆": "sports", "⚾": "sports", "🏈": "sports",
    "🎉": "celebration", "🥳": "celebration", "🎊": "celebration", "🎈": "celebration",
    "👍": "positive", "👎": "negative",
}


@pytest.fixture(scope="module")
def categories(spark):
    return spark.createDataFrame(list(GLYPHS.items()), "glyph string, category string")


@pytest.fixture(scope="module")
def users(spark):
    # Made-up registry (ids and passwords invented for the test) with a
    # repeated row and an upper-case twin that is another user.
    return spark.createDataFrame([("user1", "p"), ("user1", "p"), ("User2", None)], "user_id string, password string")


@pytest.fixture(scope="module")
def posted(spark):
    rows = [(1, "user1", "😄", "1704067201"), (2, "USER1", "😄", "1704067201"), (3, "nobody", "😢", None),
            (4, None, "😄", "1704067201"), (5, "user1 ", "😄", "1"), (6, "User2", "🔥", "x"),
            (7, "user1", "😄", "1704067201")]
    return spark.createDataFrame(rows, "request_id long, user_id string, emoji_type string, timestamp string")


def test_admission_is_exact_and_never_duplicates(posted, users):
    assert sorted(r.request_id for r in admit_users(posted, users).collect()) == [1, 6, 7]


def test_rejection_is_the_complement(posted, users):
    assert sorted(r.request_id for r in reject_users(posted, users).collect()) == [2, 3, 4, 5]


def test_flag_registered(posted, users):
    flags = {r.request_id: r.registered for r in flag_registered(posted, users).collect()}
    assert flags == {1: True, 2: False, 3: False, 4: False, 5: False, 6: True, 7: True}


def test_receipts(posted, users, categories):
    receipts = {r.request_id: r for r in ingest_receipts(posted, users, categories).collect()}
    assert len(receipts) == 7
    assert (receipts[1].status, receipts[1].message, receipts[1].emoji_type) == (200, "Emoji received", "happy")
    assert (receipts[6].status, receipts[6].emoji_type) == (200, "unknown")
    refused = receipts[2]
    assert (refused.status, refused.message, refused.user_id, refused.emoji_type, refused.timestamp) == \
        (403, "User not found", None, None, None)
