SELECT sid, evt_dttm, mb, count(*) AS duplicate_count,
       concat_ws(',', if(count(DISTINCT [pid]) > 1, 'pid', NULL),
                 if(count(DISTINCT [cc1]) > 1, 'cc1', NULL),
                 if(count(DISTINCT [cc2]) > 1, 'cc2', NULL),
                 if(count(DISTINCT [tech]) > 1, 'tech', NULL),
                 if(count(DISTINCT [apn_nm]) > 1, 'apn_nm', NULL)) AS fields,
       count(DISTINCT src_nm) AS sources
FROM usage GROUP BY sid, evt_dttm, mb HAVING fields <> ''
