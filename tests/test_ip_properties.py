import ipaddress

from hypothesis import given, settings
from hypothesis import strategies as st

from logvista.functions import ip as ipf

octet_text = st.one_of(st.integers(0, 300).map(str), st.sampled_from(["", "a", "01", "999999999999999999999"]))
addr_text = st.one_of(
    st.tuples(octet_text, octet_text, octet_text, octet_text).map(".".join),
    st.ip_addresses(v=4).map(str),
    st.text(alphabet="0123456789.:[]", max_size=18),
)


def expected_value(text):
    parts = text.split(".")
    if len(parts) != 4 or not all(p.isdigit() and p.isascii() for p in parts):
        return None
    values = [int(p) for p in parts]
    if any(v > 255 for v in values):
        return None
    return (values[0] << 24) | (values[1] << 16) | (values[2] << 8) | values[3]


@settings(max_examples=1, deadline=None)
@given(st.lists(addr_text, min_size=200, max_size=200))
def test_ipv4_to_long_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    got = [r.n for r in df.select(ipf.ipv4_to_long("ip").alias("n")).collect()]
    assert got == [expected_value(t) for t in texts]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.ip_addresses(v=4), st.integers(0, 32)), min_size=200, max_size=200))
def test_cidr_bounds_match_python(spark, nets):
    rows = [(f"{a}/{p}",) for a, p in nets]
    out = ipf.with_cidr_bounds(spark.createDataFrame(rows, "network string")).collect()
    for (a, p), r in zip(nets, out):
        net = ipaddress.ip_network(f"{a}/{p}", strict=False)
        assert (r.prefix_len, r.network_start, r.network_end) == (
            p, int(net.network_address), int(net.broadcast_address))
