"""A hand-traced 18-line feed used by several tests.

The lines are made up for the tests. Vehicle 20122 has an out-of-order
line; 10001 starts and ends occupied and has one wrong date and one bad
time; 10002 has a status outside {0, 1}.
"""

GOLDEN_LINES = """\
20122|A|0|0|0|0|0|0|2018-04-01 08:15:16|2018-04-01 08:15:15|121.5202|31.2502|20.0|90.0|9
20122|A|0|1|0|0|0|0|2018-04-01 08:00:01|2018-04-01 08:00:00|121.4701|31.2301|0.0|90.0|9
20122|A|0|0|0|0|0|0|2018-04-01 08:00:11|2018-04-01 08:00:10|121.4702|31.2302|12.0|90.0|9
20122|A|0|0|0|0|0|0|2018-04-01 08:05:11|2018-04-01 08:05:10|121.4902|31.2402|48.0|90.0|9
20122|A|0|1|0|0|0|0|2018-04-01 08:10:11|2018-04-01 08:10:10|121.5102|31.2502|0.0|90.0|9
20122|A|0|1|0|0|0|0|2018-04-01 08:12:11|2018-04-01 08:12:10|121.5152|31.2502|30.0|90.0|9
20122|A|0|1|0|0|0|0|2018-04-01 08:20:16|2018-04-01 08:20:15|121.5402|31.2602|0.0|90.0|9
10001|A|0|0|0|0|0|0|2018-04-01 08:09:01|2018-04-01 08:09:00|121.3202|31.1902|60.0|0.0|8
10001|A|0|1|0|0|0|0|2018-04-01 08:10:41|2018-04-01 08:10:40|121.3302|31.1902|10.0|0.0|8
10001|A|0|0|0|0|0|0|2018-04-01 08:12:21|2018-03-31 08:12:20|121.3402|31.1902|20.0|0.0|8
10001|A|0|1|0|0|0|0|2018-04-01 08:13:01|not-a-time|121.3502|31.1902|99.0|0.0|8
10002|A|0|0|0|0|0|0|2018-04-01 09:00:01|2018-04-01 09:00:00|121.8001|31.1501|7.0|0.0|7
10002|A|0|2|0|0|0|0|2018-04-01 09:00:11|2018-04-01 09:00:10|121.8001|31.1501|7.0|0.0|7
10002|A|0|1|0|0|0|0|2018-04-01 09:00:21|2018-04-01 09:00:20|121.8001|31.1501|7.0|0.0|7
10002|A|0|2|0|0|0|0|2018-04-01 09:00:31|2018-04-01 09:00:30|121.8001|31.1501|7.0|0.0|7
10002|A|0|1|0|0|0|0|2018-04-01 09:00:41|2018-04-01 09:00:40|121.8001|31.1501|7.0|0.0|7
10002|A|0|0|0|0|0|0|2018-04-01 09:00:51|2018-04-01 09:00:50|121.8001|31.1501|7.0|0.0|7
10002|A|0|1|0|0|0|0|2018-04-01 09:01:01|2018-04-01 09:01:00|121.8001|31.1501|7.0|0.0|7
"""


def golden_lines(spark):
    rows = [(i + 1, "1804/01/08/1804010800.txt", line) for i, line in enumerate(GOLDEN_LINES.splitlines())]
    return spark.createDataFrame(rows, "line_id long, src_file string, line string")
