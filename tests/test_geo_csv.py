from logvista.sources import geo


def test_locations_csv_quotes_flags_and_first_row(spark, tmp_path):
    # Made-up location file in the published CSV layout.
    text = ("geoname_id,locale_code,continent_code,continent_name,country_iso_code,country_name,"
            "subdivision_1_iso_code,subdivision_1_name,subdivision_2_iso_code,subdivision_2_name,"
            "city_name,metro_code,time_zone,is_in_european_union\n"
            '1001,en,EU,Europe,DE,Germany,,,,,"x ""q"", y",,Europe/Berlin,1\n'
            "1001,en,EU,Europe,DE,Germany,,,,,Later,,Europe/Berlin,1\n"
            "1002,zh-CN,AS,亚洲,CN,中国,,,,,,,Asia/Shanghai,0\n")
    path = tmp_path / "locations-en.csv"
    path.write_text(text, encoding="utf-8")
    rows = geo.read_geo_locations_csv(spark, [str(path)])
    loaded = {(r.geoname_id, r.locale_code): r for r in geo.load_geo_locations(rows).collect()}
    assert loaded[(1001, "en")].city_name == 'x "q", y'
    assert loaded[(1001, "en")].is_in_european_union is True
    assert loaded[(1002, "zh-CN")].is_in_european_union is False
    assert loaded[(1002, "zh-CN")].subdivision_1_name == ""
    checks = geo.location_key_check(rows).collect()
    assert [(c.geoname_id, c.copies) for c in checks] == [(1001, 2)]


def test_blocks_csv_to_ranges_and_prefixes(spark, tmp_path):
    # Made-up blocks file in the published CSV layout.
    text = ("network,geoname_id,registered_country_geoname_id,represented_country_geoname_id,"
            "is_anonymous_proxy,is_satellite_provider,postal_code,latitude,longitude,accuracy_radius\n"
            "10.0.0.77/24,5,6,,0,0,,1.5,2.5,10\n"
            "1.2.3/24,7,7,,0,0,x,1,1,1\n"
            "8.8.8.8/32,,,,1,0,94043,,,\n")
    path = tmp_path / "blocks.csv"
    path.write_text(text, encoding="utf-8")
    blocks = geo.read_geo_blocks_csv(spark, str(path))
    ranges = {r.network: (r.network_start, r.network_end, r.geoname_id) for r in geo.load_geo_ranges(blocks).collect()}
    assert ranges == {"10.0.0.77/24": (167772160, 167772415, 5), "8.8.8.8/32": (134744072, 134744072, 0)}
    prefixes = {r.network: r for r in geo.load_geo_prefixes(blocks).collect()}
    assert prefixes["10.0.0.77/24"].postal_code == "" and prefixes["8.8.8.8/32"].is_anonymous_proxy == 1
    assert [r.network for r in geo.geo_block_rejects(blocks).collect()] == ["1.2.3/24"]
