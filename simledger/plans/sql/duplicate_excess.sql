SELECT sid, evt_dttm, mb, copies - 1 AS excess_rows, mb * (copies - 1) AS excess_mb
FROM records WHERE copies > 1
