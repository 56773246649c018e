"""Brute-force reference implementations of the library's distributed algorithms."""

from collections import defaultdict
from itertools import groupby


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def find_pairs_within_distance(
    left_names, right_names, max_distance: int
) -> list[tuple]:
    """Return all pairs within ``max_distance`` edits, pruning only by length and character set."""
    char_sets = {name: set(name) for name in (*left_names, *right_names)}
    distances = (
        (left, right, 0 if left == right else edit_distance(left, right))
        for left in left_names
        for right in right_names
        if abs(len(left) - len(right)) <= max_distance
        and len(char_sets[left] - char_sets[right]) <= max_distance
    )
    return [pair for pair in distances if pair[2] <= max_distance]


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component, including itself."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def tokenize(text: str | None, is_token_char) -> list[str]:
    return [
        "".join(chars)
        for is_token, chars in groupby((text or "").upper(), is_token_char)
        if is_token
    ]


def name_of(row: dict) -> str:
    return "".join(tokenize(row["description"], str.isalpha))


def extract_description_words(row: dict) -> set[str]:
    return {
        word for word in tokenize(row["description"], str.isalpha) if len(word) >= 4
    }


def is_spend(row: dict) -> bool:
    is_spend_category = row["category"] not in (None, "Transfer", "Income")
    return is_spend_category and row["transaction_type"] == "expense"


def get_valid_rules(rules: list[dict]) -> list[dict]:
    valid_rules = [
        r
        for r in rules
        if (r["pattern"] or "").strip() and (r["category"] or "").strip()
    ]
    return sorted(valid_rules, key=lambda rule: rule["rule_no"])


def categorize_row(rules, row: dict) -> str:
    text = (row["description"] or "").upper()
    default = "Income" if row["transaction_type"] == "income" else "Uncategorized"
    return next(
        (rule["category"] for rule in rules if rule["pattern"].upper() in text), default
    )


def get_latest_labels(reviews: list[dict]) -> dict[int, str]:
    sorted_reviews = sorted(
        reviews, key=lambda review: (review["reviewed_at"], review["review_id"])
    )
    latest_labels = {
        review["transaction_id"]: review["category"] for review in sorted_reviews
    }
    return {id_: label for id_, label in latest_labels.items() if label is not None}


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def parse_csv_records(text: str, separator: str) -> list[list[str]] | None:
    """Parse ``text`` into records character by character; return ``None`` on malformed quoting."""
    records, fields, pos = [], [], 0

    def newline_length(start: int) -> int:
        return (
            2 if text.startswith("\r\n", start) else int(text.startswith("\n", start))
        )

    while pos < len(text) or fields:
        if not fields and newline_length(pos):
            pos += newline_length(pos)
            continue
        value = ""
        if text.startswith('"', pos):
            while text.startswith('"', pos):
                quote_end = text.find('"', pos + 1)
                if quote_end < 0:
                    return None
                value = value + text[pos:quote_end]
                pos = quote_end + 1
            value = value[1:]
        else:
            while (
                pos < len(text)
                and text[pos] not in (separator, '"')
                and not newline_length(pos)
            ):
                value, pos = value + text[pos], pos + 1
        fields.append(value)
        if text.startswith(separator, pos):
            pos += 1
        elif pos == len(text) or newline_length(pos):
            records = [*records, fields]
            fields = []
            pos = pos + newline_length(pos)
        else:
            return None
    return records
