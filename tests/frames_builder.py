"""Builds small relay logs from scenario scripts for tests.

A script is a list of steps on one relay; the step's position (from 1) is its
``seq``.  Steps: ``"+a"`` opens connection a, ``"-a"`` closes it,
``"a=bob"`` is an announce by a, ``"a:ann>bob"`` a text message from ann to bob
sent over a, ``"a:ann>none"`` one without a recipient key and ``"a:ann>''"``
one with an empty recipient.  All names and texts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random

from relayflow.schemas import FRAMES

BASE = dt.datetime(2026, 9, 7, 0, 0, 0)
NAMES = ["ann", "bob", "cy", "dee", ""]


def script_rows(script, relay="r1"):
    rows = []
    for i, step in enumerate(script, start=1):
        ts = BASE + dt.timedelta(seconds=i)
        if step.startswith("+"):
            rows.append((relay, i, ts, step[1:], "open", None))
        elif step.startswith("-"):
            rows.append((relay, i, ts, step[1:], "close", None))
        elif "=" in step:
            conn, name = step.split("=", 1)
            rows.append((relay, i, ts, conn, "frame", json.dumps({"sender": name})))
        else:
            conn, rest = step.split(":", 1)
            sender, to = rest.split(">", 1)
            env = {"sender": sender, "string": f"text {i}", "id": f"m{i}"}
            if to == "''":
                env["recipient"] = ""
            elif to != "none":
                env["recipient"] = to
            rows.append((relay, i, ts, conn, "frame", json.dumps(env)))
    return rows


def frames_df(spark, rows):
    return spark.createDataFrame(rows, FRAMES)


def random_log(seed, relays=("r1", "r2"), steps=120):
    """A made-up log: connections open, announce themselves again and again, send and close."""
    rng = random.Random(seed)
    rows = []
    for relay in relays:
        script, conns, held = [], [], {}
        for i in range(steps):
            move = rng.random()
            if not conns or move < 0.15:
                conns.append(f"{relay}c{i}")
                script.append("+" + conns[-1])
            elif move < 0.25:
                script.append("-" + conns.pop(rng.randrange(len(conns))))
            else:
                conn = rng.choice(conns)
                if move < 0.6:
                    held[conn] = held[conn] if conn in held and rng.random() < 0.7 else rng.choice(NAMES)
                    script.append(f"{conn}={held[conn]}")
                else:
                    script.append(f"{conn}:{rng.choice(NAMES[:4])}>{rng.choice([*NAMES[:4], 'none', repr('')])}")
        rows += script_rows(script, relay)
    return rows
