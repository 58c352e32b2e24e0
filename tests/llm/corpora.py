"""Small test corpora. All text is synthetic."""

import random

CLASHING_COLUMN_NAMES = (
    "key row score label words tokens lines fingerprint component dropped template found spans "
    "site layout block part ids n_words runs collapsed step node position shard slot rows a.b"
).split()

_SYLLABLES = "ba ko mi ru te lan sor vi pe du fen ga".split()


def generate_text(seed, num_words):
    """Generate ``num_words`` random pseudo-words, deterministically for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "Two WORDS"),
    (6, "two\twords\n"),
    (7, "Zoë's naïve café\xa0ÉTÉ 中文字符 😀😀 e\u0301 \u2003x\x85y\x1cz\x00 İß"),
    (8, "it's <|endoftext|> 3.14  and\n\n  $#* &%|<> \r\nend.\nNext, line.\n"),
    (9, generate_text(9, 60_000)),
    (10, "x" * 20_000),
    (11, generate_text(11, 80)),
    (11, generate_text(11, 80)),
    (-12, generate_text(11, 80)),
    (13, generate_text(13, 70)),
    (13, generate_text(14, 70)),
    (None, generate_text(13, 70)),
    (None, generate_text(15, 60)),
    (None, None),
    (2**40, "la la la la\nla la la la\n\n\nthe end"),
]
