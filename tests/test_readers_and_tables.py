"""CSV readers with declared schemas, scoring requests arriving on a stream, and the
forecast table's replace-by-window writes. Rows are made up for the tests."""

import datetime as dt
import pyarrow as pa
import pytest

from tests.builders import TRIP_TYPES, trips_from_grid, write_table
from zonecast.sources.tables import BOOKING_EXPORT_HEADER, read_booking_csv, read_zone_lookup_csv


def test_booking_csv_with_spaced_header(spark, tmp_path):
    path = tmp_path / "bookings.csv"
    lines = [
        BOOKING_EXPORT_HEADER,
        '2025-01-14,09:05,CNR000000001,Success,CUST000001,Auto,Mill,Quay,8.9,19.4,False,,False,,False,,1025,28.54,3.6,4.3',
        '2025-01-16,15:24,CNR000000002,Canceled by Customer,CUST000002,,Mill,Quay,,,True,"late, then cancelled",False,,False,,,,,',
    ]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    rows = read_booking_csv(spark, str(path)).collect()
    assert len(rows) == 2
    assert rows[0].booking_time == "09:05" and rows[0].booking_value == 1025.0
    assert rows[0].canceled_rides_by_customer is False
    assert rows[1].booking_time == "15:24"  # stays text, never inferred as a time
    assert rows[1].vehicle_type is None and rows[1].avg_vtat is None
    assert rows[1].reason_for_canceling_by_customer == "late, then cancelled"


def test_zone_lookup_csv_reads_na_as_missing(spark, tmp_path):
    path = tmp_path / "zones.csv"
    text = ('"LocationID","Borough","Zone","service_zone"\r\n'
            '56,"Harbor Isle","Quarry Yards","Outer Zone"\r\n'
            '57,"Westbrook","Quarry Yards","Outer Zone"\r\n'
            '264,"Unknown","N/A","N/A"\r\n'
            '265,"N/A","Outside of Region","N/A"\r\n')
    path.write_bytes(text.encode("utf-8"))
    got = {r.LocationID: (r.Borough, r.Zone, r.service_zone) for r in read_zone_lookup_csv(spark, str(path)).collect()}
    assert got == {56: ("Harbor Isle", "Quarry Yards", "Outer Zone"), 57: ("Westbrook", "Quarry Yards", "Outer Zone"),
                   264: ("Unknown", None, None), 265: (None, "Outside of Region", None)}


@pytest.fixture(scope="module")
def small_trips(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small_trips"))
    grid = {1: [1, 2, 3, 4, 5, 6, 7, 8] * 24, 2: [0, 1, 0, 2, 0, 1, 0, 3] * 24}
    write_table(folder, "taxi_trips", trips_from_grid(dt.datetime(2024, 1, 2), grid), TRIP_TYPES)
    write_table(folder, "taxi_zones", [{"LocationID": 1, "Borough": "North", "Zone": "Quay", "service_zone": "Yellow"}],
                pa.schema([("LocationID", pa.int32()), ("Borough", pa.string()), ("Zone", pa.string()),
                           ("service_zone", pa.string())]))
    return folder


def test_parsed_bookings_round_trip_through_csv(spark, sf001, tmp_path):
    from zonecast.plans import exports
    from zonecast.sources.exports import write_booking_csv

    rows = exports.booking_line_parse(spark, sf001, quarantine_path=str(tmp_path / "q")).drop("line_no")
    out = str(tmp_path / "csv")
    write_booking_csv(rows, out)
    back = read_booking_csv(spark, out)
    assert back.columns == rows.columns
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
