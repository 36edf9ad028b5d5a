"""SQL fragments for base and quality strings, which are always ASCII."""


def piece(text: str, offset: str, length: str | int) -> str:
    """Return SQL for a substring at a 0-based ``offset``. Slicing bytes avoids scanning for character boundaries."""
    return f"string(substring(binary({text}), int({offset}) + 1, int({length})))"


def concat_ordered(sort_key: str, text: str) -> str:
    """Return a SQL aggregate that concatenates the strings of a small group in ``sort_key`` order."""
    return f"array_join(sort_array(collect_list(struct({sort_key} AS place, {text} AS text))).text, '')"
