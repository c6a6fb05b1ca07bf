"""The refreshed client table: the latest export of every client."""

import datetime

from ledgerweave.plans.client_table import refresh_clients

DAY = datetime.datetime(2026, 3, 2)


def test_latest_export_wins(spark):
    # Made-up clients and landed files.
    late, early = DAY + datetime.timedelta(hours=1), DAY - datetime.timedelta(days=1)
    clients = spark.createDataFrame(
        [(1, "Ann", "Lee", "old@x.test", "France", early), (2, "Bo", "Fox", "b@x.test", None, late),
         (3, "Cy", None, "c@x.test", "France", DAY), (4, None, "Z", "z@x.test", "France", DAY),
         (4, "Di", "Z", None, "France", DAY), (None, "No", "Id", None, None, late)],
        "id long, first_name string, last_name string, email string, country string, exported_at timestamp_ntz")
    header = "id,first_name,last_name,email,country"
    files = {"clients/2026-03-02_1.csv": [header, "1,Ann,Lee,,Spain", "2,Bo,Fox,x@x.test,Spain", "3,Cy,A,,", "3,Cy,B,,",
                                          "x5,Bad,Id,,", "6,Too,Short"],
             "clients/2026-03-02_0.csv": [header, "3,Cy,C,,"]}
    lines = spark.createDataFrame([(name, n, line) for name, text in files.items() for n, line in enumerate(text, 1)],
                                  "file_name string, line_no long, line string")
    found = {row.id: tuple(row)[1:] for row in refresh_clients(clients.union(clients), lines).collect()}
    last = "clients/2026-03-02_1.csv"
    assert found == {1: ("Ann", "Lee", None, "Spain", DAY, last), 2: ("Bo", "Fox", "b@x.test", None, late, None),
                     3: ("Cy", "B", None, None, DAY, last), 4: ("Di", "Z", None, "France", DAY, None)}
