"""Small hand-written raw tables covering the edge cases of the rental data.

All rows are made up for the tests: invented ids, names and addresses.
"""

from __future__ import annotations

import os

RENTALS_CSV = """transaction_id,user_id,vehicle_id,pickup_location,rental_start_time,rental_end_time,total_amount
t1,u1,v1,1,2024-03-01 08:00:00,2024-03-01 10:30:00,100.00
t2,u1,v1,1,2024-03-01 23:00:00,2024-03-02 01:00:00,9.51
t3,u2,v2,001,2024-03-02 09:00:00,2024-03-02 10:00:00,abc
t4,u2,v3,1,2024-03-02 12:00:00,2024-03-02 11:00:00,40.00
t5,u9,v9,2,2024-03-10 00:00:00,2024-03-10 04:00:00,60.00
t6,u3,v3,7,not-a-time,2024-03-03 10:00:00,25.50
t7,,,x,2024-03-02 06:00:00,2024-03-02 06:20:00,10.00
t8,u3,v3,2,2024-03-10 05:00:00,2024-03-10 06:00:00,60.00
"""

VEHICLES_CSV = """vehicle_id,vehicle_type
v1,sedan
v2,sedan
v3,van
v4,coupe
"""

LOCATIONS_CSV = """location_id,location_name,city,state
1,Harbor,Alton,AA
2,Depot,Alton,AA
3,Summit,Brook,BB
"""

USERS_CSV = """user_id,first_name,last_name,email
u1,Ari,Lane,u1@example.com
u2,Bo,Moss,u2@example.com
u3,Cy,Nash,u3@example.com
u4,Dee,Orr,u4@example.com
"""

TABLES = {
    "rental_transactions": RENTALS_CSV,
    "vehicles": VEHICLES_CSV,
    "locations": LOCATIONS_CSV,
    "users": USERS_CSV,
}


def write_raw_csv(root: str, overrides: dict[str, str] | None = None,
                  extra_files: dict[str, str] | None = None) -> str:
    """Write the four raw tables as CSV folders under ``root``; return ``root``."""
    tables = dict(TABLES)
    tables.update(overrides or {})
    for name, text in tables.items():
        os.makedirs(os.path.join(root, name), exist_ok=True)
        with open(os.path.join(root, name, "part-0.csv"), "w", encoding="utf-8") as f:
            f.write(text)
    for relpath, text in (extra_files or {}).items():
        with open(os.path.join(root, relpath), "w", encoding="utf-8") as f:
            f.write(text)
    return root


EXPECTED_VEHICLE_LOCATION = [
    (1, "Harbor", "Alton", "AA", "sedan", 109.51, 3, 54.76, 100.00, 9.51, 2, 1.83, 5.50),
    (1, "Harbor", "Alton", "AA", "van", 40.00, 1, 40.00, 40.00, 40.00, 1, -1.00, -1.00),
    (2, "Depot", "Alton", "AA", "van", 60.00, 1, 60.00, 60.00, 60.00, 1, 1.00, 1.00),
    (2, "Depot", "Alton", "AA", None, 60.00, 1, 60.00, 60.00, 60.00, 1, 4.00, 4.00),
    (7, None, None, None, "van", 25.50, 1, 25.50, 25.50, 25.50, 1, None, None),
    (None, None, None, None, None, 10.00, 1, 10.00, 10.00, 10.00, 0, 0.33, 0.33),
]

EXPECTED_DAILY = [
    ("2024-03-01", 2, 109.51),
    ("2024-03-02", 3, 50.00),
    ("2024-03-10", 2, 120.00),
    (None, 1, 25.50),
]

EXPECTED_USERS = [
    ("u1", "Ari", "Lane", "u1@example.com", 2, 109.51, 54.76, 100.00, 9.51, 4.50),
    ("u2", "Bo", "Moss", "u2@example.com", 2, 40.00, 40.00, 40.00, 40.00, 0.00),
    ("u3", "Cy", "Nash", "u3@example.com", 2, 85.50, 42.75, 60.00, 25.50, 1.00),
    ("u9", None, None, None, 1, 60.00, 60.00, 60.00, 60.00, 4.00),
    (None, None, None, None, 1, 10.00, 10.00, 10.00, 10.00, 0.33),
]
