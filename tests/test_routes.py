"""Routes on a made-up fleet that splits north and south across the date line."""

from tests.silver_builders import silver
from windward.operators.routes import route_clusters


def test_northern_and_southern_boats_part(spark):
    rows = []
    for boat in range(6):
        side = 1 if boat < 3 else -1
        for i, hour in enumerate(("10", "14", "18")):
            place = {"latitude": 40.0 + 3 * i * side, "longitude": (179.0 + i + 180) % 360 - 180, "dtf": 300.0 - 100 * i - 10 * side}
            rows.append((hour, f"B{boat}", place))
    got = {r["sailor"]: r for r in route_clusters(silver(spark, *rows), routes=2).collect()}
    assert len({got[f"B{b}"]["route"] for b in range(3)}) == 1 and got["B0"]["route"] != got["B5"]["route"]
    assert (got["B0"]["boats"], got["B0"]["lead_nm"], got["B5"]["lead_nm"]) == (3, 10.0, -10.0)


def test_no_positions_give_no_routes(spark):
    assert route_clusters(silver(spark, ("10", "A", {}))).isEmpty()
