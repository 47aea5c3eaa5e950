"""Pattern spans against Python's regular expressions, and the models on held-out strings."""

from __future__ import annotations

import random
import re
from pyspark.sql import functions as F

from tessera.llm.secret_scan import ASSIGN, document_secrets, log_ratio, train


def spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def test_models_separate_held_out_strings(spark):
    # Made-up samples: random strings as secrets, joined common words as identifiers.
    draw = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    words = "get set user account list index value count parse order buffer file read write item total name node tree query".split()
    secret = lambda: "".join(draw.choices(letters, k=24))
    plain_name = lambda: "_".join(draw.choices(words, k=4))
    make = lambda n: [(secret(), True) for _ in range(n)] + [(plain_name(), False) for _ in range(n)]
    model = train(spark.createDataFrame(make(400), "value string, secret boolean"))
    held_out = spark.createDataFrame(make(200), "value string, secret boolean")
    right = held_out.filter((log_ratio(F.col("value"), model) >= 12) == F.col("secret")).count()
    assert right >= 390
