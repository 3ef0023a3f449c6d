"""Synthetic edge-case rows for every input table. Malformed rows are intentional."""

import math

from tests.support.rows import (
    make_fixture,
    match,
    make_message,
    make_player_file,
    random_matches,
    make_season_file,
    make_stint,
)

TEAM_NAMES = [
    "Ash",
    "ash",
    "Ash ",
    "",
    "Café",
    "Cafe\u0301",
    'The "Herons", Old Quay',
    "\U0001f981",
    "\uff21sh",
]

MATCHES = [
    *random_matches(1, 520, TEAM_NAMES, range(200), first_id=100),
    match(-(2**63), "Ash", "ash"),
    match(2**63 - 1, "ash", "Ash"),
    match(1, day=None),
    match(1, day=None),
    match(2, home=None),
    match(3, "Ash", "Ash"),
    match(4, ftr=""),
    match(5, ftr="H "),
    match(6, "Elm", "Fir", fthg=None, ftag=None, hst=None, ast=None),
    match(7, "Elm", "Fir", ftr="D", fthg=None, hst=None, ast=None),
    match(8, league="Undated", day=None),
    match(9, league="Level", ftr="D", season="0001"),
]

MESSAGES = [
    make_message(1, match(100, ftr=None)),
    make_message(2, match(101, "Elm", "Ash", day=3)),
    make_message(3, match(102, league="Moved")),
    make_message(4, match(9, league="Level", day=None)),
    make_message(6, match(20, "Ash", "ash", "A", 370, season="2627"), hour=5),
    make_message(5, match(20, "Ash", "ash", "H", 370, season="2627"), hour=5),
    make_message(7, match(20, "Ash", "Oak", "D", 370, season="2627"), hour=1),
    *[
        make_message(
            8, match(21, "", "Ash", "D", 366, season="2627", fthg=None), hour=24 * 20
        )
    ]
    * 3,
]

FIXTURES = [
    make_fixture(-1, "Ash", "ash"),
    make_fixture(-2, "Ash", "ash"),
    make_fixture(-3, "Ash", "Ash"),
    make_fixture(-4, None, "Birch"),
    make_fixture(-5, None, None),
    make_fixture(-6, "Elm", "Oak"),
    make_fixture(-7, "Oak", "Oak", league="Undated"),
    make_fixture(-8, "", "Ash"),
]

STINTS = [
    make_stint(-9, "Split", minutes=200, pos=None, team="Ash"),
    make_stint(
        -8,
        "Split",
        minutes=250,
        pos="MF,FW",
        team="Elm",
        league="South",
        performance_pk=20,
    ),
    make_stint(-7, "Split", minutes=None, team=None, age=None),
    make_stint(
        -6,
        "Split",
        "2526",
        pos=None,
        age=None,
        playing_time_90s=10.0,
        per_90_minutes_gls=0.125,
    ),
    make_stint(-5, "Short", minutes=449, playing_time_90s=math.nan),
    make_stint(
        -4,
        None,
        playing_time_90s=12.0,
        per_90_minutes_gls=math.nan,
        performance_gls=None,
    ),
    make_stint(-13, "Gap", "2324"),
    make_stint(-12, "Gap", "2526"),
    make_stint(-23, "Wrap", "9899"),
    make_stint(-22, "Wrap", "9900"),
    make_stint(-21, "Wrap", "0001"),
    make_stint(-20, "Wrap", "24/25"),
    make_stint(-33, "Tie B", minutes=470, performance_gls=47),
    make_stint(-32, "Tie A", minutes=1410, performance_gls=141),
    make_stint(-31, "Tie B", "2526"),
    make_stint(-30, "Tie A", "2526"),
]

SEASON_FILES = [
    make_season_file(-1, None),
    make_season_file(-2, ""),
    make_season_file(-3, "<html>\n<h1>Busy</h1>\n", hour=9),
    make_season_file(-4, "Date,HomeTeam,AwayTeam,FTR\n,,,\n", hour=9),
    make_season_file(
        -5,
        '\ufeff"FTR",,HomeTeam,FTR,Date, HS,Odds,Odds\r\nH,x,"A, ""B""",D,1/2/99\r\n\r\nh\r\n',
    ),
    make_season_file(
        -6,
        "Date,FTHG,FTAG,FTR\n31/02/2020,1.0,-1,D,extra\n2020-02-29,007,1234567890, ",
        "2425",
    ),
]

PLAYER_FILES = [
    make_player_file(-1, None),
    make_player_file(-2, "player,only one line\n"),
    make_player_file(
        -3,
        "\ufeffPlayer,,_age,Playing Time,Playing Time\r\n,season,,90s\r\n N ,0001,n/a,1.\r\n\r\n,,",
    ),
    make_player_file(
        -4,
        'player,player,Performance,performance, 2 Caps \n,,G-PK,G/PK\n"O""Neil, J",x,1,2,3,4\n',
    ),
]

TABLES = {
    "match_results": MATCHES,
    "result_feed": MESSAGES,
    "upcoming_fixtures": FIXTURES,
    "player_stints": STINTS,
    "season_files": SEASON_FILES,
    "player_files": PLAYER_FILES,
}
