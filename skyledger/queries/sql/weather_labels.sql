-- Labels of the WMO weather interpretation codes.
SELECT unnest(codes) AS weathercode, label
FROM (VALUES
    ([0, 1], '晴'), ([2], '多云'), ([3], '阴'), ([45], '雾'), ([48], '雾凇'),
    ([51, 61], '小雨'), ([53, 63], '中雨'), ([55, 65], '大雨'), ([56, 57, 66, 67], '冻雨'),
    ([71], '小雪'), ([73], '中雪'), ([75], '大雪'), ([77], '冰粒'),
    ([80], '阵雨'), ([81], '中阵雨'), ([82], '大阵雨'), ([85], '阵雪'), ([86], '大阵雪'),
    ([95], '雷阵雨'), ([96], '雷阵雨冰雹'), ([99], '强雷阵雨冰雹')
) AS wmo_codes(codes, label)
