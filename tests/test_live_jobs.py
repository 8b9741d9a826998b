"""Streaming jobs over a made-up topic, stopped and restarted between slices, against plain Python."""

import datetime as dt
import random

import numpy as np
import pytest
from beaconflow.streaming import redelivery

T0 = 1_775_000_000_000
MINUTE = 60_000
ONCE = {"availableNow": True}
TOPIC = "seq long, kafka_time timestamp, value string"


def _line(at, en, uid, **params):
    more = "".join(f"&{k}={v}" for k, v in params.items())
    return f"10.0.0.1|{at}|h|/log.gif?en={en}&uid={uid}{more}"


@pytest.fixture(scope="module")
def topic():
    """Five hours of messages in order of arrival: late, repeated, rejected, and half of them from one visitor."""
    rng = random.Random(11)
    messages, arrival = [], T0
    for _ in range(600):
        arrival += rng.choice([0, 700, 5_000, 60_000])
        at = arrival - rng.choice([0, 0, 0, 3_000, 900_000, 7_200_000, 9_000_000])
        uid = rng.choice(["robot", "u1", "u2", "u3", "robot", "u4"])
        line = rng.choice([
            _line(at, "e_pv", uid), _line(at, "e_s", uid, kw="+Shoes"), _line(at, "e_s", uid, kw="hat"), _line(at, "e_s", uid, kw="+"),
            _line(at, "e_bp", uid, pid="0012"), _line(at, "e_bp", uid, pid=rng.choice("123")), _line(at, "e_bp", uid, pid="x1"),
            _line(at, "e_ad", uid, pid=rng.choice(["4", "05", "x"])), "not a beacon",
        ])
        messages.append((arrival, line))
        if rng.random() < 0.2:
            arrival += rng.choice([10, 40 * MINUTE, 20 * MINUTE]) if rng.random() < 0.1 else 10
            messages.append((arrival, rng.choice(messages[-40:])[1]))
    return [(seq, at, value) for seq, (at, value) in enumerate(messages)]


def _events(topic):
    for _, arrival, value in topic:
        if "|" in value:
            at = int(value.split("|")[1])
            yield arrival, at, dict(x.split("=") for x in value.split("?")[1].split("&"))


def test_copies_at_the_edge_of_the_horizon():
    at = np.array([0, 5, 10, 11, 20, 21, 22])
    assert redelivery.first_copies(at, None, 10) == [0, 3, 6]
    assert redelivery.first_copies(at, 11, 10) == [6]
    assert redelivery.first_copies(at, 12, 10) == []
