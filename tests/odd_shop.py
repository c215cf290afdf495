"""A small shop dataset covering input edge cases. All data, including the malformed lines, is synthetic."""

import json
import random

NAN, INF = float("nan"), float("inf")
SECONDS_PER_DAY = 86_400
HOLDOUT_START_TS = 1_372_636_800
FEED_START_TS = 1_404_172_800

EDGE_CASE_IDS = [
    "",
    " ",
    "i1",
    " I1",
    "007",
    "7",
    'a"b',
    "a,b",
    "\\N",
    "null",
    "two\nlines",
    "é",
    "～",
    "🎮",
]
ITEM_IDS = [f"I{i}" for i in range(70)] + EDGE_CASE_IDS
USER_IDS = [f"U{i}" for i in range(50)] + ["", " U1", "ü", "～", "🎮", None]
RATING_VALUES = [
    1.0,
    2.0,
    3.0,
    4.0,
    4.0,
    5.0,
    5.0,
    5.0,
    4.5,
    -1.0,
    0.0,
    10.0,
    None,
    NAN,
    INF,
    -INF,
]
STOP_WORDS = ["the", "and", "of", "the", "s", "it's"]
WORDS = (
    "space fleet farm puzzle cable usb race kart dragon quest pixel arcade The THE the, and of it's café café "
    "冒険 ½ x_y <b>new</b> no gap 42 🎮 Жарко"
).split(" ")
PLATFORMS = [
    "PC",
    "PC",
    "PC",
    "PC",
    "pc",
    "Néo/via: 50%",
    "Néo/via: 50%",
    "",
    "Kid's Corner",
    None,
]
CATEGORY_LABELS = [
    "Titles",
    "Cables and Adapters",
    "Best of the Year",
    "Racing, Sports",
    "",
    " Titles",
    "輸入",
    "🎮",
    None,
]
EDGE_CASE_CATEGORIES = [
    None,
    [],
    [[]],
    [None],
    [["Games"]],
    [None, ["Games", "PC"]],
    [[None, "PC"]],
]
EDGE_CASE_DESCRIPTIONS = [None, "", " \t\n", "the and of", "unique\x0bword\x0cs\r"]

EDGE_CASE_RATING_LINES = [
    "",
    " ",
    "user,item,rating,time",
    "U1;I1;5.0;1",
    "U1,I1",
    "U1,I1,5.0",
    ",,,",
    "U1,,5.0,1",
    ",I1,4,",
    "U1, ,3,1",
    '"U1","I1","5.0","1"',
    '"U1,"I1,5.0,1',
    "U1,I1, 4.0 ,2013-02-30",
    "U1,I1,\t4.0,1",
    "U1,I1,-1.5,-7,extra,fields",
    "U1,I1,five,1",
    "U1,I1,NaN,1",
    "U1,I1,1e3,1",
    "U1,I1,.5,1",
    "U1,I1,5.,1",
    "U1,I1,+5,1",
    "U1,I1,٥,1",
    "U1,I1,5 ,1",
    "U1,I1,5, 1",
    "U1,I1,5,999999999999999999",
    "U1,I1,5,1000000000000000000",
    "#U1,I1,5,007",
]
EDGE_CASE_METADATA_LINES = [
    "",
    "   ",
    "page could not be fetched",
    "ends in a colon:",
    "null",
    "42",
    "{}",
    '[{"asin": "L1"}]',
    '{"asin": "L2"} trailing',
    '{"asin": "L3"}{"asin": "L4"}',
    '{"asin": "L5"}, {"asin": "L6"}',
    '{"asin": "L7"}, {"asin": "L8"}] {}',
    '{"asin": "L9", "description": "cut o',
    "{'asin': 'M1', 'maker': 'Caf\\xe9'}",
    "{'asin': 'M2', 'related': {'maker': None}}",
    "{'asin': 'M3', 'categories': [['Games', None]]}",
    '  {"asin": "M3", "categories": ["Games", "PC", null], "description": "flat"}\t',
    '{"asin": 12, "categories": "Games", "description": {"a":[1,true]}}',
    '{"asin": "M4", "categories": "[[\\"Games\\"]]", "description": false}',
    '{"asin": "M5", "categories": ["Games", ["PC"]], "ASIN": "other", "": 1}',
    '{"asin": "M6", "categories": {"Games": 1}, "always_null": null}',
    '{"asin": "M7", "categories": [["Games", 5, null], null, []], "price": "12"}',
    "{'asin': 'M8', 'description': 'it\\'s \"quoted\"', 'withdrawn': true}",
    '{"description": "it\'s \\"quoted\\"", "asin": "M8", "categories": null}',
    '{"asin": "M9", "description": ""}',
    '{"asin": "M9"}',
    '{"asin": "M9"}',
    '{"asin": null, "categories": [["Games", "PC"]]}',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    ratings = _generate_ratings(rng)
    rating_lines = [
        ",".join("" if field is None else str(field) for field in row)
        for row in _generate_ratings(rng)
    ]
    metadata_lines = [
        _generate_metadata_line(rng, product) for product in _generate_products(rng)
    ]
    return {
        "ratings": ratings,
        "rating_lines": _assign_line_ids(
            rng,
            [line for line in rating_lines if "\n" not in line]
            + EDGE_CASE_RATING_LINES,
        ),
        "rating_feed": _generate_rating_feed(rng),
        "products": _generate_products(rng),
        "metadata_lines": _assign_line_ids(
            rng, metadata_lines + EDGE_CASE_METADATA_LINES
        ),
        "product_changes": _generate_changes(rng),
        "stop_words": [(word,) for word in STOP_WORDS],
        "start_centers": [
            (2, "PC", 1.0),
            (2, "Titles", 0.5),
            (3, "PC", 1.0),
            (3, "Titles", 0.5),
            (5, "", 1.5),
            (8, "in no product", 50.0),
            (2**40, "輸入", 1.0),
        ],
        "embeddings": _generate_embeddings(rng),
    }


def _generate_ratings(rng):
    # I0 has the maximum rating count (200). I3 is exactly at the narrow threshold and I12 at the broad threshold.
    rating_counts = dict(
        zip(ITEM_IDS, [200, 150, 101, 100, 120, 40, 35, 30, 25, 20, 20, 11, 10])
    )
    rating_counts |= {
        item: rng.choice([0, 1, 2, 3, 5, 8])
        for item in [*ITEM_IDS[13:], "unlisted", None]
    }
    timestamps = [
        HOLDOUT_START_TS + days * SECONDS_PER_DAY
        for days in (-3000, -700, -400, -181, -100, -1, 0, 184, 300)
    ]
    rows = [
        (
            rng.choice(USER_IDS),
            item,
            rng.choice(RATING_VALUES),
            rng.choice([*timestamps * 4, None, 0, -5, 2**62]),
        )
        for item, count in rating_counts.items()
        for _ in range(count)
    ]
    rng.shuffle(rows)
    return rows


def _generate_content(rng):
    paths = [
        [
            "Games",
            rng.choice(PLATFORMS),
            *rng.choices(CATEGORY_LABELS, k=rng.randrange(3)),
        ]
        for _ in range(2)
    ]
    categories = rng.choice([paths[:1], paths[:1], paths, paths[:1] * 2])
    description = rng.choice(" \n").join(rng.choices(WORDS, k=rng.randrange(1, 9)))
    return (
        rng.choice(EDGE_CASE_CATEGORIES) if rng.random() < 0.12 else categories,
        rng.choice(EDGE_CASE_DESCRIPTIONS) if rng.random() < 0.15 else description,
    )


def _generate_products(rng):
    content = {item: _generate_content(rng) for item in ITEM_IDS[1:]}
    content["I1"] = ([["Games", "PC", "Titles"]], "Space fleet: the dragon quest")
    content["I2"] = ([["Games", "PC"]], "farm puzzle of the space kart")
    content["I4"] = ([["Games", "PC"]], None)
    content["I5"] = ([["Games", "Alone"]], "usb cable")
    content["I6"] = ([["Games", "PC"]], "the")
    content["I7"] = ([["Games", ""]], "pixel arcade race café")
    content["I8"] = ([["Games", "Néo/via: 50%"]], "pixel quest usb 42")
    content |= {
        item: (content[item][0], "dragon quest, space fleet")
        for item in ITEM_IDS[20:29]
    }
    rows = [(item, *fields) for item, fields in content.items()]
    return rows + rng.choices(rows, k=6) + [rows[0]] * 30 + [(None, None, None)] * 2


def _generate_metadata_line(rng, product):
    fields = list(zip(("asin", "categories", "description", "price"), (*product, 9.99)))
    rng.shuffle(fields)
    return json.dumps(dict(fields), ensure_ascii=rng.random() < 0.5)


def _assign_line_ids(rng, lines):
    return list(zip(rng.sample(range(3 * len(lines)), len(lines)), lines))


def _generate_rating_feed(rng):
    rows = []
    for event_id in rng.sample(range(1000), 400):
        item = rng.choice(
            ["I30", "I30", "I12", "newcomer", "I1", "I7", rng.choice([*ITEM_IDS, None])]
        )
        received_ts = FEED_START_TS + rng.randrange(40) * SECONDS_PER_DAY // 4
        delay = rng.choice(
            [
                0,
                60,
                60,
                7 * SECONDS_PER_DAY,
                7 * SECONDS_PER_DAY + 1,
                -7 * SECONDS_PER_DAY,
                -7 * SECONDS_PER_DAY - 1,
            ]
        )
        ts = rng.choice([*[received_ts - delay] * 18, None, -(2**63)])
        rows.append(
            (
                event_id,
                rng.choice(USER_IDS),
                item,
                rng.choice(RATING_VALUES),
                ts,
                received_ts,
            )
        )
    return rows + rng.choices(rows, k=60)


def _generate_changes(rng):
    rows = []
    for change_id in rng.sample(range(500), 70):
        is_removed = rng.random() < 0.3
        item = rng.choice([*ITEM_IDS[10:40], "newcomer", "never listed"])
        content = (None, None) if is_removed else _generate_content(rng)
        rows.append(
            (change_id, item, FEED_START_TS + rng.randrange(4), is_removed, *content)
        )
    return rows + rng.choices(rows, k=10)


def _generate_embeddings(rng):
    vectors = [
        [rng.gauss(0, 1) for _ in range(rng.choice([4, 4, 4, 3]))] for _ in range(40)
    ]
    vectors += [vectors[0]] * 5 + [
        [1.0, 2.0],
        [1.0, -1.0, 1.0, -1.0],
        [1.0, 1.0, -1.0, -1.0],
    ]
    vectors += [
        None,
        [],
        [1.0],
        [0.1] * 4,
        [1.0, None, 2.0, 3.0],
        [1.0, NAN, 2.0, 3.0],
        [1.0, -INF, 2.0, 3.0],
    ]
    ids = rng.sample(range(-10, 200), len(vectors))
    return [
        (vec_id, vector, rng.choice([0, 0, 0, 1, 2, None]))
        for vec_id, vector in zip(ids, vectors)
    ]
