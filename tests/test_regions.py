import numpy as np

from starmart.plans.regions import location_clusters


def test_every_point_is_in_its_nearest_region(spark):
    rng = np.random.default_rng(1)
    centres = [(-23.5, -46.6), (-3.1, -60.0), (-30.0, -51.2)]
    rows = []
    for i in range(300):
        c = centres[i % 3]
        rows.append((i + 1, f"{i:05d}", float(c[0] + rng.normal(0, 0.3)), float(c[1] + rng.normal(0, 0.3))))
    rows.append((999, "00000", 0.0, 0.0))  # an outlying point is kept
    dim = spark.createDataFrame(rows, "geo_sk int, zip string, latitude double, longitude double")
    out = location_clusters(dim, k=4).collect()
    assert len(out) == len(rows)
    cs = {r.region: (r.region_latitude, r.region_longitude) for r in out}
    for r in out:
        d = {k: (r.latitude - v[0]) ** 2 + (r.longitude - v[1]) ** 2 for k, v in cs.items()}
        assert d[r.region] <= min(d.values()) + 1e-9
    same = {r.region for r in out if r.geo_sk % 3 == 1 and r.geo_sk <= 300}
    assert len(same) == 1
