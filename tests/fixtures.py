"""Small invented report inputs covering the edge cases of the domain.

All rows are made up for the tests: both window edges, a negative
correction, a repeated header, extra fields, an unpadded date, letter-case
variants, a sum above 32 bits, a duplicated row, the header marker inside a
data line and a zero total.
"""

from __future__ import annotations

import datetime as dt

FEED_TEXT = """date,location,new_cases,new_deaths
2019-12-31,Alpha,27,1
2020-01-01,Alpha,10,2
2020-03-31,Alpha,20,3
2020-04-08,Alpha,-5,4
2020-04-09,Alpha,100,50
2020-02-29,Beta d'Or (North),7,0
date,location,new_cases,new_deaths
2020-04-05,Gamma,3,1,999,999
2020-2-1,alpha,1,0
2020-02-01,World,2147483647,5
2020-02-02,World,2147483647,6
2020-02-01,WORLD,2,1
2020-02-10,International,9,1
2020-02-10,International,9,1
2020-02-10,new_cases land,8,8
2019-12-31,Zeta,4,0
2020-03-01,Nil,0,0
"""

POPULATION_TEXT = """unused0,location,unused2,unused3,population
x,Alpha,x,x,5000
x,Alpha,x,x,1000

x,Beta d'Or (North),x,x,809
x,Gamma,x,x,
x,Zeta,x,x,0
x,Nil,x,x,0
x,International
x,Unreported,x,x,42
"""

D = dt.date
_T = dt.datetime(2020, 5, 1, 6, 0)

# The data lines of FEED_TEXT as typed reports (the header-marker line is a
# header for the text jobs, so it is not a report).
DAILY_ROWS = [
    (1, D(2019, 12, 31), "Alpha", 27, 1, _T),
    (2, D(2020, 1, 1), "Alpha", 10, 2, _T),
    (3, D(2020, 3, 31), "Alpha", 20, 3, _T),
    (4, D(2020, 4, 8), "Alpha", -5, 4, _T),
    (5, D(2020, 4, 9), "Alpha", 100, 50, _T),
    (6, D(2020, 2, 29), "Beta d'Or (North)", 7, 0, _T),
    (7, D(2020, 4, 5), "Gamma", 3, 1, _T),
    (8, D(2020, 2, 1), "alpha", 1, 0, _T),
    (9, D(2020, 2, 1), "World", 2147483647, 5, _T),
    (10, D(2020, 2, 2), "World", 2147483647, 6, _T),
    (11, D(2020, 2, 1), "WORLD", 2, 1, _T),
    (12, D(2020, 2, 10), "International", 9, 1, _T),
    (12, D(2020, 2, 10), "International", 9, 1, _T),
    (13, D(2019, 12, 31), "Zeta", 4, 0, _T),
    (14, D(2020, 3, 1), "Nil", 0, 0, _T),
]
DAILY_SCHEMA = (
    "report_id long, date date, location string, new_cases long, new_deaths long, "
    "reported_at timestamp_ntz"
)

POPULATION_ROWS = [
    (2, "AAA", "Alpha", "Europe", 2020, 5000),
    (3, "AAA", "Alpha", "Europe", 2020, 1000),
    (5, "BBB", "Beta d'Or (North)", "Europe", 2020, 809),
    (6, "GGG", "Gamma", "Asia", 2020, None),
    (7, "ZZZ", "Zeta", None, 2020, 0),
    (8, "NNN", "Nil", "Asia", 2020, 0),
    (10, "UUU", "Unreported", "Africa", 2020, 42),
]
POPULATION_SCHEMA = (
    "line_no long, area_code string, location string, continent string, "
    "population_year int, population long"
)

# Expected results by location; a missing key means no row.
Q1 = {
    "Alpha": 25, "Beta d'Or (North)": 7, "Gamma": 3, "International": 18, "Nil": 0,
    "WORLD": 2, "World": 4294967294, "alpha": 1,
}
Q2_RANGE_A = {
    "Alpha": 5, "Beta d'Or (North)": 0, "International": 2, "Nil": 0, "WORLD": 1,
    "World": 11, "alpha": 0,
}
Q2_RANGE_B = {"Alpha": 3, "Zeta": 0}
Q4_RANGE_A = {
    "Alpha": 30, "Beta d'Or (North)": 7, "International": 18, "Nil": 0, "WORLD": 2,
    "World": 4294967294, "alpha": 1,
}
Q3 = {"Alpha": 152000.0, "Beta d'Or (North)": 8652.65760197775, "Nil": "NaN", "Zeta": float("inf")}
