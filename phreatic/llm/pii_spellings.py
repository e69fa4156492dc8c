"""Data augmentation for the PII tagger: synthetic format variants and hard negatives."""

import re
from random import Random

_OBFUSCATION_TEMPLATES = ["[{}]", "({})", "{{{}}}", " [{}] ", " ({}) ", " {{{}}} "]

# Placeholders: Y = year, M = month, D = day, T = two-digit time field, N = number below 1000, # = any digit.
_HARD_NEGATIVE_TEMPLATES = [
    *("Y-M-D", "D-M-Y", "D.M.Y", "D/M/Y", "Y/M/D", "Y-M-D T:T", "D.M.Y T:T:T"),
    *("Y-Y", "(Y-Y)", "(Y) Y-Y", "Y Y Y", "Y, Y, Y", "(Y) N-N", "Y-Y (Y)"),
    *("N,###,###", "N,###,###.##", "N.###,##", "N.######", "N.####, N.####"),
    *("978-#-###-#####-#", "978-#-##-######-#", "N, N, N, N", "N-N, N-N"),
]


def generate_variant(kind: str, value: str, random: Random) -> str:
    """Generate a random obfuscated or alternatively formatted variant of a standard-format PII value."""
    template = random.choice(_OBFUSCATION_TEMPLATES)
    if kind == "email":
        obfuscated = value.replace("@", template.format("at"))
        return random.choice(
            [
                obfuscated,
                obfuscated.replace(".", template.format("dot")),
                f"{value[0]}é{value[1:]}",
            ]
        )
    if kind == "ip":
        return value.replace(".", template.strip().format("."))
    # Use random digits so the tagger learns the format instead of memorising the few numbers in one corpus.
    digits = "".join(random.choices("0123456789", k=16))
    if kind == "card":
        group_sizes = random.choice(
            [[4, 4, 4, 4], [4, 4, 4, 4], [4, 6, 5], [4, 6, 4], [15]]
        )
        return random.choice(" -.").join(_split_digit_groups(digits, group_sizes))
    if random.random() < 0.35:
        area_code = str(random.randint(200, 999))
        group_sizes = [3, 4]
    else:
        area_code = "0" + str(random.randint(1, 10 ** random.randint(1, 3) - 1))
        group_sizes = random.choice(
            [[random.randint(6, 8)], [2, 2, 2, 2], [3, 2, 2], [3, 3], [3, 4], [4, 4]]
        )
    separator = random.choice("  -.")
    return random.choice(
        [f"({area_code}) ", area_code + separator, area_code + separator]
    ) + separator.join(_split_digit_groups(digits, group_sizes))


def generate_hard_negative(random: Random) -> str:
    """Generate a non-PII numeric string, such as a date, year range or amount."""
    generators = {
        "Y": lambda: str(random.randint(1700, 2039)),
        "M": lambda: f"{random.randint(1, 12):02}",
        "D": lambda: f"{random.randint(1, 31):02}",
        "T": lambda: f"{random.randrange(60):02}",
        "N": lambda: str(random.randint(1, 10 ** random.randint(1, 3) - 1)),
        "#": lambda: str(random.randrange(10)),
    }
    return re.sub(
        "[YMDTN#]",
        lambda match: generators[match[0]](),
        random.choice(_HARD_NEGATIVE_TEMPLATES),
    )


def _split_digit_groups(digits: str, group_sizes: list[int]) -> list[str]:
    return [
        digits[sum(group_sizes[:index]) :][:size]
        for index, size in enumerate(group_sizes)
    ]
