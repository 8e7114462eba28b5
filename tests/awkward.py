"""Small versions of the standard tables that cover edge cases. All data is synthetic and deliberately corrupted."""

from __future__ import annotations

import csv
import datetime
import io
import json
import math
import random

from tagloom.functions.labels import SUBJECT_CODES
from tagloom.sources.tables import FLAG_COLUMNS, RECORD_COLUMNS

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
IDEOGRAPH = "\N{CJK UNIFIED IDEOGRAPH-6E2C}"
E_ACUTE = "\N{LATIN SMALL LETTER E WITH ACUTE}"

FRAGMENTS = [
    *[
        "Sample",
        "sample",
        "text",
        "texts",
        "textx",
        "for",
        "classification",
        "a",
        "aa",
        "NA",
        "null",
        "[UNK]",
        "##s",
    ],
    *[" "] * 12,
    *[
        ".",
        ",",
        '"',
        "'",
        "\\",
        "#",
        "$",
        "\t",
        "\n",
        "\r",
        "\r\n",
        "\x00",
        "\x0b",
        "\x1f",
        "\x85",
        "7",
    ],
    *[
        NO_BREAK_SPACE,
        BYTE_ORDER_MARK,
        IDEOGRAPH,
        E_ACUTE,
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{EM DASH}",
    ],
    *[
        "\N{ZERO WIDTH SPACE}",
        "\N{LINE SEPARATOR}",
        "\N{REPLACEMENT CHARACTER}",
        "\N{TEST TUBE}",
        chr(0x2B820),
    ],
]

# Token IDs are non-contiguous, and the special tokens do not come first.
TOKENS = [
    "Sample",
    "[SEP]",
    "text",
    ".",
    "class",
    "[PAD]",
    "##ification",
    "for",
    "##s",
    "[UNK]",
    "a",
    "##a",
]
TOKENS += [IDEOGRAPH, E_ACUTE, "[CLS]", "#", "7", "##7", "never", "##text"]
TOKEN_IDS = {token: 5_000_000_000 - 7 * index for index, token in enumerate(TOKENS)}

LABEL_NAMES = [
    "Zeta [A]",
    "Alpha, Beta [B]",
    "Beta [B]",
    "Kid's [M]",
    "Arts [K]",
    "arts [k]",
    "In [x] side [Z]",
]
LABEL_NAMES += [
    "plain",
    "",
    "[",
    'say "so" [C]',
    "tab\there [K] ",
    "line\N{LINE SEPARATOR}break [a.b]",
]
MALFORMED_LABEL_LISTS = [
    None,
    "",
    "['a',]",
    "('a',)",
    "[None]",
    "1+1",
    "['a'] x",
    "['a']\n",
    "['a\\b']",
    "['a' 'b']",
    "[\t]",
]

MALFORMED_BODIES = [
    *[
        None,
        "",
        "null",
        "{}",
        "17",
        "texts=a",
        '{"texts": "a',
        "{'texts': 'a'}",
        '[{"texts": "a"}]',
        '{"Texts": "a"}',
    ],
    *[
        '{"texts": 17}',
        '{"texts": true}',
        '{"texts": ["a"]}',
        '{"texts": {"texts": "a"}}',
        '{"texts": null}',
    ],
    *[
        '{"texts": "a"} x',
        '{"texts": "a"},{}',
        '{"texts": "a"}{}',
        '{"texts": "a", "texts": 1}',
        '{"texts": "a\nb"}',
    ],
]
EDGE_CASE_BODIES = [
    '{"texts": "17"}',
    '{"texts": ""}',
    '{"texts": " "}',
    ' {"texts": 1,\n"texts": "text"}\r\n',
]

START_TIME = datetime.datetime(2024, 3, 1, tzinfo=datetime.UTC)


def text(rng: random.Random) -> str:
    return "".join(rng.choices(FRAGMENTS, k=rng.choice([1, 2, 3, 8, 20, 40])))


def texts(rng: random.Random, n: int) -> list[str | None]:
    """Generate ``n`` texts, a third identical, including nulls, blanks, near-duplicates and length-limit cases."""
    edge_cases = [
        None,
        None,
        "",
        "",
        " ",
        "NA",
        "a" * 100,
        "a" * 101,
        "hot text ",
        "Hot text",
    ]
    edge_cases += ["a " * count for count in (97, 98, 99, 510, 511, 3000)]
    pool = [text(rng) for _ in range(n // 2)]
    samples = edge_cases + ["hot text"] * (n // 3)
    samples += rng.choices(pool, k=n - len(samples))
    return rng.sample(samples, n)


def random_label_list(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(MALFORMED_LABEL_LISTS)
    names = rng.choices(LABEL_NAMES, k=rng.randrange(5))
    quoted = [f'"{name}"' if "'" in name else f"'{name}'" for name in names]
    return (
        rng.choice(["[", " [ "])
        + rng.choice([",", " , "]).join(quoted)
        + rng.choice(["]", " ] "])
    )


def record(rng: random.Random, abstract: str | None) -> dict:
    return {
        "title": rng.choice([None, "", text(rng)]),
        "abstract_text": abstract,
        "headings": random_label_list(rng),
        "accession": rng.choice([None, -5, 0, 10**15 + rng.randrange(50)]),
        "journal": rng.choice([None, "", "Annals", "annals"]),
        "meshroot": random_label_list(rng),
        **{name: rng.choice([0, 0, 1, 1, 2, None]) for name in FLAG_COLUMNS},
        "flag_n": None,
    }


def make_csv_content(
    records: list[dict], line_terminator: str = "\n", quoting: int = csv.QUOTE_MINIMAL
) -> str:
    content = io.StringIO()
    writer = csv.DictWriter(
        content,
        RECORD_COLUMNS,
        lineterminator=line_terminator,
        quoting=quoting,
        extrasaction="ignore",
    )
    writer.writeheader()
    writer.writerows(records)
    return content.getvalue()


def random_deliveries(
    rng: random.Random, abstracts: list[str | None]
) -> list[str | None]:
    header, padding = make_csv_content([]), "," * 16
    edge_cases = [
        '"a"b"c,x"y,,+7',
        '"",z,,9223372036854775808',
        "t,y,, 7",
        "t,w,,1e3",
        "t,v,,.5",
        "t,u,,-007",
    ]
    files = [
        None,
        "",
        header,
        BYTE_ORDER_MARK
        + "\n\n"
        + header
        + "".join(f"{row}{padding}\r\r\n" for row in edge_cases),
    ]
    files += [
        f'{header}""\n \nx,a,,{padding},\nx,b,,{padding}2147483648\nx,c,,{padding}"1',
        f'{header}x,d,,{padding}"1""',
    ]
    for _ in range(14):
        records = [
            record(rng, rng.choice([text(rng), rng.choice(abstracts)]))
            for _ in range(rng.randrange(9))
        ]
        content = make_csv_content(
            records,
            rng.choice(["\n", "\r\n", "\r"]),
            rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        files.append(
            rng.choice(["", BYTE_ORDER_MARK])
            + content[: rng.choice([None, None, -1, len(content) * 3 // 4])]
        )
    return files + files[-3:]


def label_vector(rng: random.Random) -> str | None:
    bits = [rng.choice("01") if code != "K" else "0" for code in SUBJECT_CODES]
    valid = [
        "[" + " ".join(bits) + "]",
        "'[" + "\n ".join(bits) + " ]'",
        NO_BREAK_SPACE.join(bits),
    ]
    malformed = [
        None,
        "[]",
        "[0 1 ... 0]",
        valid[0].replace(" ", ", "),
        valid[0].replace("1", "2") + "2",
        " " + valid[0],
    ]
    return rng.choice(valid if rng.random() < 0.85 else malformed)


def random_vector(
    rng: random.Random, length: int, values: list[float]
) -> list[float | None] | None:
    valid = rng.choices(values, k=length)
    malformed = [None, [], valid[1:], [*valid, 1.0]]
    malformed += [
        [*valid[1:], invalid_value]
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    return valid if rng.random() < 0.85 else rng.choice(malformed)


def with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    duplicated = (
        rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 3)
    )
    return rng.sample(duplicated, len(duplicated))


def random_timestamp(rng: random.Random) -> datetime.datetime:
    return START_TIME + datetime.timedelta(
        hours=rng.choice([1, 2, 24, 47, 48, 72]), microseconds=rng.choice([0, -1, 5])
    )


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    abstracts = texts(rng, 300)
    row_ids = rng.sample([-(2**62), 48, 49914, 2**62, *range(100, 396)], 300)
    example_ids = [-3, 2**61, *range(10, 606, 2)]
    bodies = [
        json.dumps({"texts": request_text}, ensure_ascii=rng.random() < 0.5)
        for request_text in texts(rng, 90)
    ]
    log_rows = [
        {
            "log_id": log_id,
            "run_name": rng.choice(["b", "B", E_ACUTE]),
            "epoch": rng.choice([1, 1, 1, 2]),
            "phase": rng.choice(["train", "val", "val", "val", "tst", "Train"]),
            "batch_id": rng.randrange(6),
            "example_id": rng.choice(
                [10, rng.randrange(0, 640, 2), rng.randrange(0, 640, 2)]
            ),
            "logits": random_vector(
                rng, 15, [-800.0, -2.5, -0.25, -0.0, 0.0, 1e-30, 0.25, 0.75, 3.0, 800.0]
            ),
            "logged_at": random_timestamp(rng),
        }
        for log_id in range(1500)
    ]
    return {
        "articles": [
            {"row_id": row_id, **record(rng, abstract)}
            for row_id, abstract in zip(row_ids, abstracts)
        ],
        "corpus_files": [
            {
                "file_id": index * 7 % 29,
                "file_name": "delivery.csv",
                "csv_text": content,
            }
            for index, content in enumerate(random_deliveries(rng, abstracts))
        ],
        "split_examples": [
            {
                "example_id": example_id,
                "split_name": rng.choice(
                    ["train", "train", "train", "val", "val", "tst", "other"]
                ),
                "abstract_text": abstract,
                "label_vector": label_vector(rng),
            }
            for example_id, abstract in zip(example_ids, texts(rng, 300))
        ],
        "encoder_vectors": with_duplicates(
            rng,
            [
                {
                    "example_id": i,
                    "embedding": random_vector(rng, 32, [-1.5, 0.0, 0.1, 40.0]),
                }
                for i in range(0, 560, 2)
            ],
        ),
        "logit_log": with_duplicates(
            rng,
            log_rows + [{**log_rows[1], "log_id": -1, "epoch": 3, "phase": "train"}],
        ),
        "predict_requests": with_duplicates(
            rng,
            [
                {
                    "request_id": index,
                    "sent_at": random_timestamp(rng),
                    "caller": rng.choice([None, "app"]),
                    "body": body,
                }
                for index, body in enumerate(
                    bodies + MALFORMED_BODIES + EDGE_CASE_BODIES
                )
            ],
        ),
        "wordpieces": [
            {"token_id": token_id, "token": token}
            for token, token_id in TOKEN_IDS.items()
        ],
        "checkpoint_weights": [
            {
                "epoch": epoch,
                "code": code,
                "token_id": token_id,
                "weight": rng.randint(-8, 8) / 8,
            }
            for epoch in range(1, 6)
            for code in [*SUBJECT_CODES[1:], "Q"]
            for token_id in [*TOKEN_IDS.values(), 1]
            if rng.random() < 0.7
        ],
        "dense_head": [
            {
                "code": code,
                "bias": 0.5,
                "weights": [
                    rng.uniform(-1, 1) for _ in range(31 if code == "B" else 32)
                ],
            }
            for code in reversed(SUBJECT_CODES)
        ],
    }
