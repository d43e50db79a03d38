"""A hand-built campaign of twelve made-up customers, each chosen for one attribution edge case.

Ids, ages, incomes and amounts are invented for the tests.
"""

from offerlens.sources import schemas

OFFERS = [
    ("b1", "bogo", 5, 5, 5.0, ["email"]),
    ("d1", "discount", 10, 2, 7.0, ["web", "email"]),
    ("i1", "informational", 0, 0, 3.0, []),
]

PROFILES = [
    ("p01", "F", 25, 20130801, 32000.0), ("p02", "M", 34, 20140215, 45000.0),
    ("p03", "F", 41, 20150310, 51000.0), ("p04", None, 118, 20160229, None),
    ("p05", "M", 48, 20170505, 58000.0), ("p06", "O", 52, 20180701, 62000.0),
    ("p07", "F", 59, 20171111, 66000.0), ("p08", "M", 63, 20160920, 74000.0),
    ("p09", "F", 67, 20151231, 83000.0), ("p10", None, 118, 20180101, None),
    ("p11", "M", 72, 20170404, 97000.0), ("p12", "O", 80, 20140606, 110000.0),
]

REWARD = {"b1": 5.0, "d1": 2.0, "i1": 0.0}


def _events():
    plan = {
        "p01": ("b1", "R0 V6 C30 T30=12.50"), "p02": ("b1", "R0 V0 C0 T0=6.00"),
        "p03": ("d1", "R24 C48 T48=10.00 V60"), "p04": ("d1", "R24 C48 T48=11.00"),
        "p05": ("b1", "R24 V30 C144 T144=5.00"), "p06": ("b1", "R0 V6 C120 T120=5.00"),
        "p07": ("d1", "R0 R336 V342 C360 T360=20.00"), "p08": ("i1", "R168 V240 R336 V342"),
        "p09": (None, "T12=0.10 T18=0.15"), "p11": ("b1", "V50"),
        "p12": ("d1", "R168 V174 C180 T180=15.25 R408 V414"),
    }
    rows = []
    for person, (offer, text) in plan.items():
        for token in text.split():
            kind, rest = token[0], token[1:]
            if kind == "T":
                hour, amount = rest.split("=")
                rows.append((person, "transaction", int(hour), (None, None, float(amount), None)))
            elif kind == "R":
                rows.append((person, "offer received", int(rest), (offer, None, None, None)))
            elif kind == "V":
                rows.append((person, "offer viewed", int(rest), (offer, None, None, None)))
            else:
                rows.append((person, "offer completed", int(rest),
                             (None, offer, None, REWARD[offer])))
    return rows


EVENTS = _events()

# (person, occurrence): received, viewed, completed, end, viewed_on_time,
# completed_on_time, completed_after_viewing
EXPECTED_INSTANCES = {
    ("p01", 0): (0.5, 6, 30, 120.5, 1, 1, 1),
    ("p02", 0): (0.5, 0.5, 0.5, 120.5, 1, 1, 0),
    ("p03", 0): (24, 60, 48, 192, 1, 1, 0),
    ("p04", 0): (24, None, 48, 192, 0, 1, 0),
    ("p05", 0): (24, 30, 144, 144, 1, 0, 0),
    ("p06", 0): (0.5, 6, 120, 120.5, 1, 1, 1),
    ("p07", 0): (0.5, 342, 360, 168.5, 0, 0, 0),
    ("p07", 1): (336, None, None, 504, 0, 0, 0),
    ("p08", 0): (168, 240, None, 240, 0, 0, 0),
    ("p08", 1): (336, 342, None, 408, 1, 0, 0),
    ("p11", 0): (None, 50, None, 120, 1, 0, 0),
    ("p12", 0): (168, 174, 180, 336, 1, 1, 1),
    ("p12", 1): (408, 414, None, 576, 1, 0, 0),
}


def campaign(spark):
    portfolio = spark.createDataFrame(OFFERS, schemas.PORTFOLIO)
    profiles = spark.createDataFrame(PROFILES, schemas.PROFILES)
    transcript = spark.createDataFrame(EVENTS, schemas.TRANSCRIPT)
    return portfolio, profiles, transcript
