"""Nine synthetic items whose recommendations can be verified by hand. A and B are the head (most-rated) items."""

import json
from pathlib import Path

RATINGS_BY_ITEM = {
    "A": [5, 4, 5, 4],
    "B": [3, 4, 5],
    "C": [2, 5],
    "D": [1],
    "E": [3],
    "F": [4],
    "G": [5],
    "I": [2],
}
RATINGS = [
    (f"u{user}", item, float(rating), 1)
    for item, ratings in RATINGS_BY_ITEM.items()
    for user, rating in enumerate(ratings)
]
PRODUCTS = [
    ("A", [["Games", "PC"]], "space strategy game with the fleet"),
    ("B", [["Games", "PC"]], "space fleet fleet fleet strategy game"),
    ("C", [["Games", "PC"], ["Games", "Retro"]], "The space game"),
    ("D", [["Games", "PC"]], "farm puzzle"),
    ("E", [["Hardware", "Cables"]], "usb cable for the console"),
    ("F", [["Hardware", "Cables"]], None),
    ("H", [["Games", "PC"]], "unrated space game"),
    ("I", None, "usb adapter"),
]
STOP_WORDS = ["for", "the", "with"]


def write_raw_files(output_dir: Path) -> tuple[str, str]:
    """Write the ratings and metadata files, each with intentionally truncated lines, and return their paths."""
    ratings_path = output_dir / "ratings.csv"
    metadata_path = output_dir / "metadata.json"
    ratings_path.write_text(
        "\n".join([*(",".join(map(str, row)) for row in RATINGS), "u1,A", "u1,A"])
    )
    records = [
        json.dumps(dict(zip(("asin", "categories", "description"), row)))
        for row in PRODUCTS
    ]
    metadata_path.write_text("\n".join([*records, '{"asin": "G", "cate']))
    return str(ratings_path), str(metadata_path)
