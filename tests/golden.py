"""A small hand-checked export file and helpers to load it as one athlete.

The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

GOLDEN_EXPORT = """### SETTING ######

row_id,USERID,gender,DOB,mass,length,week_start,TIMESTAMP
1,7,,1990-05-04,lbs,inches,0,"2024-01-22 12:00:00"
######
### WORKOUT SESSIONS ######

_id,USERID,workout_time,rest_time,starttime
1,7,1800,900,1704103200
2,7,3600,900,1704708000
3,7,0,0,1705917600
,7,60,60,1705917600
######
### EXERCISE LOGS ######

_id,USERID,eid,ename,belongSys,belongsession,mydate,logTime,record,logs
10,7,2001,Flat Press,1,1,2024-01-01,1704103500,140,"100x10,bad,120X5,"
11,7,2001,Flat Bench Press,1,2,2024-01-08,1704708300,155,"60x10,150x1"
12,7,2002,Front Squat,1,99,2024-01-22,1705917900,240,200x6
13,7,2002,Front Squat,1,3,not-a-date,1705917000,,200x6
######
### EXERCISE SET LOGS ######

exercise_log_id,set_index,weight_lbs,reps,set_type,log_time
11,0,60,10,Warm Up,1704708100
11,1,150,1,mystery,0
13,0,200,6,default,1705917000
,0,1,1,default,0
######
### EXERCISE RECORDS ######
_id,USERID,eid,belongSys,record,recordReachTime
1,7,2001,1,140,1704103500
2,7,2001,1,155,1704708300
### profile ######
_id,USERID,mydate,weight,waist
1,7,2023-12-30,200,0
2,7,2024-01-10,180,34
3,7,2024-01-22,0,33
### NOTES ######
_id,USERID,eid,title,mynote,mydate
1,7,2001,PR,"easy, ""clean"" single",2024-01-08
### CUSTOM EXERCISES ######
_id,USERID,name
2003,7
"""


def files_frame(spark, bodies):
    """An export_files-shaped DataFrame from (athlete_id, export_id, received_at, body) tuples."""
    return spark.createDataFrame(
        bodies, "athlete_id bigint, export_id string, received_at timestamp, body string")


def golden_files(spark):
    return files_frame(spark, [(7, "athlete_id=7/export_2024-01-22.csv", dt.datetime(2024, 1, 23), GOLDEN_EXPORT)])


# Name rules used by the tests: a subset of the product's rule list, in order.
TEST_RULES = [
    (1, "pattern", "squat|leg press", "quads", "legs", True),
    (2, "pattern", "bench press|chest press|push ?up", "chest", "push", True),
    (3, "pattern", "\\bfly|flye|pec ?deck", "chest", "push", False),
    (4, "pattern", "rear delt|reverse fly|face pull", "rear delts", "pull", False),
    (5, "pattern", "curl|bicep", "biceps", "pull", False),
]


def lookups(spark, rules=TEST_RULES, seed=(), overrides=()):
    from ironledger.sources.landed import Lookups

    return Lookups(
        seed=spark.createDataFrame(list(seed), "eid int, exercise_name string, muscle_group string, "
                                               "movement string, is_compound boolean"),
        overrides=spark.createDataFrame(list(overrides), "eid int, muscle_group string, movement string, "
                                                         "is_compound boolean, kind string, edited_at timestamp"),
        rules=spark.createDataFrame(list(rules), "rule_no int, match_kind string, pattern string, "
                                                 "muscle_group string, movement string, is_compound boolean"),
    )


def golden_model(spark, **kw):
    from ironledger.plans.model import Model
    from ironledger.plans.pipeline import landed_from_files

    return Model(landed_from_files(golden_files(spark)), lookups(spark, **kw))
