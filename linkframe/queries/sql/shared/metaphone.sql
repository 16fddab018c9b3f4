-- The Double Metaphone codes of every surname in ${set}_records, worked out letter by letter.
${set}_surnames AS (
    SELECT DISTINCT pk, upper(regexp_replace(replace(name, 'ß', 'ss'), '^[\x00- ]+|[\x00- ]+\z', '', 'g')) AS name
    FROM (SELECT pk, unnest(lastnames) AS name FROM ${set}_records)
),
${set}_spelling(name, place, code, alternate) AS (
    SELECT DISTINCT name, IF(left(name, 2) IN ('GN', 'KN', 'PN', 'PS', 'WR'), 2, 1), '', '' FROM ${set}_surnames
    UNION ALL
    SELECT name, place + sound[3]::INT, code || sound[1], alternate || sound[2]
    FROM (
        SELECT *, string_split(CASE
            WHEN c IN ('A', 'E', 'I', 'O', 'U', 'Y') THEN IF(place = 1, 'A,A,1', ',,1')
            WHEN c IN ('B', 'F', 'K', 'N', 'Q', 'V') THEN repeat(translate(c, 'BQV', 'PKF') || ',', 2) || run
            WHEN c IN ('Ç', 'Ñ') THEN repeat(translate(c, 'ÇÑ', 'SN') || ',', 2) || 1
            WHEN two = 'CH' THEN CASE
                WHEN rest LIKE 'CHIA%' OR around LIKE '%BA|CHER%' OR around LIKE '%MA|CHER%'
                    OR regexp_matches(around, '[^AEIOUY]A\|CH([^IE]|\z)') THEN 'K,K,2'
                WHEN place > 1 AND rest LIKE 'CHAE%' THEN 'K,X,2'
                WHEN regexp_matches(around, '^\|CH(ARAC|ARIS|OR|YM|EM)') AND name NOT LIKE 'CHORE%' THEN 'K,K,2'
                WHEN germanic OR name LIKE 'MC%' OR regexp_matches(around, 'OR\|CH(ES|ID)|AR\|CHIT|\|CH[TS]')
                    OR regexp_matches(around, '(^|[AOUE])\|CH([LRNMBHFVW ]|\z)') THEN 'K,K,2'
                ELSE IF(place = 1, 'X,X,2', 'X,K,2') END
            WHEN c = 'C' THEN CASE
                WHEN around LIKE '|CAESAR%' THEN 'S,S,2'
                WHEN two = 'CZ' AND around NOT LIKE '%WI|%' THEN 'S,X,2'
                WHEN rest LIKE 'CCIA%' THEN 'X,X,3'
                WHEN two = 'CC' AND around NOT LIKE 'M|%' THEN CASE
                    WHEN NOT regexp_matches(rest, '^CC[IEH]') OR rest LIKE 'CCHU%' THEN 'K,K,2'
                    ELSE IF(regexp_matches(around, '^A\||U\|CCE[ES]'), 'KS,KS,3', 'X,X,3') END
                WHEN two IN ('CI', 'CE', 'CY') THEN IF(regexp_matches(rest, '^CI[OEA]'), 'S,X,2', 'S,S,2')
                WHEN regexp_matches(rest, '^C [CQG]') THEN 'K,K,3'
                ELSE IF(regexp_matches(rest, '^C([KGQ]|C([^EI]|\z))'), 'K,K,2', 'K,K,1') END
            WHEN two = 'DG' THEN IF(regexp_matches(rest, '^DG[IEY]'), 'J,J,3', 'TK,TK,2')
            WHEN c = 'D' THEN IF(two IN ('DT', 'DD'), 'T,T,2', 'T,T,1')
            WHEN two = 'GH' THEN CASE
                WHEN around LIKE '|GHI%' THEN 'J,J,2'
                WHEN NOT after_vowel THEN 'K,K,2'
                WHEN regexp_matches(around, '(?s)([BHD]..?|[BH]...|I)\|') THEN ',,2'
                ELSE IF(regexp_matches(around, '(?s)[CGLRT].U\|'), 'F,F,2', 'K,K,2') END
            WHEN two = 'GN' THEN CASE
                WHEN place = 2 AND after_vowel AND NOT slavic THEN 'KN,N,2'
                ELSE IF(slavic OR rest LIKE 'GNEY%', 'KN,KN,2', 'N,KN,2') END
            WHEN c = 'G' THEN CASE
                WHEN rest LIKE 'GLI%' AND NOT slavic THEN 'KL,L,2'
                WHEN regexp_matches(around, '^\|G(Y|E[SPBLYIR]|I[BLNE])') THEN 'K,J,2'
                WHEN regexp_matches(rest, '^G(ER|Y)') AND NOT regexp_matches(name, '^[DRM]ANGER')
                    AND NOT regexp_matches(around, '[EI]\||[RO]\|GY') THEN 'K,J,2'
                WHEN regexp_matches(around, '\|G[EIY]|[AO]\|GGI') THEN
                    IF(germanic OR rest LIKE 'GET%', 'K,K,2', IF(rest LIKE 'GIER%', 'J,J,2', 'J,K,2'))
                ELSE 'K,K,' || run END
            WHEN c = 'H' THEN IF((place = 1 OR after_vowel) AND regexp_matches(rest, '^H[AEIOUY]'), 'H,H,2', ',,1')
            WHEN c = 'J' THEN CASE
                WHEN name LIKE 'SAN %' OR name = 'JOSE' OR around LIKE '|JOSE %' THEN 'H,H,1'
                WHEN rest LIKE 'JOSE%' OR after_vowel AND NOT slavic AND two IN ('JA', 'JO') THEN 'J,H,1'
                WHEN place = 1 THEN 'J,A,' || run
                WHEN rest = 'J' THEN 'J, ,1'
                ELSE IF(regexp_matches(around, '[SKL]\||\|J[LTKSNMBZ]'), ',,', 'J,J,') || run END
            WHEN c = 'L' THEN IF(regexp_matches(around, '(?s)(I\|LL[OA]|A\|LLE(.*[AO]S?)?)\z'), 'L,,', 'L,L,') || run
            WHEN c = 'M' THEN 'M,M,' || IF(regexp_matches(around, 'U\|MB(ER|\z)'), 2, run)
            WHEN c = 'P' THEN IF(two = 'PH', 'F,F,2', IF(two IN ('PP', 'PB'), 'P,P,2', 'P,P,1'))
            WHEN c = 'R' THEN
                IF(around LIKE '%IE|R' AND NOT slavic AND right(name, 5) NOT IN ('MEIER', 'MAIER'), ',R,', 'R,R,')
                || run
            WHEN two = 'SC' THEN CASE
                WHEN regexp_matches(rest, '^SCHE[RN]') THEN 'X,SK,3'
                WHEN regexp_matches(rest, '^SCH(OO|UY|E[DM])') THEN 'SK,SK,3'
                WHEN rest LIKE 'SCH%' THEN IF(regexp_matches(around, '^\|SCH([^AEIOUYW]|\z)'), 'X,S,3', 'X,X,3')
                ELSE IF(regexp_matches(rest, '^SC[IEY]'), 'S,S,3', 'SK,SK,3') END
            WHEN c = 'S' THEN CASE
                WHEN regexp_matches(around, '[IY]\|SL') THEN ',,1'
                WHEN around LIKE '|SUGAR%' THEN 'X,S,1'
                WHEN two = 'SH' THEN IF(regexp_matches(rest, '^SH(EIM|OEK|OL[MZ])'), 'S,S,2', 'X,X,2')
                WHEN regexp_matches(rest, '^SI[OA]') THEN IF(slavic, 'S,S,3', 'S,X,3')
                WHEN two = 'SZ' THEN 'S,X,2'
                WHEN regexp_matches(around, '^\|S[MNLW]') THEN 'S,X,1'
                ELSE IF(regexp_matches(around, '[AO]I\|S\z'), ',S,', 'S,S,') || run END
            WHEN c = 'T' THEN CASE
                WHEN regexp_matches(rest, '^T(ION|IA|CH)') THEN 'X,X,3'
                WHEN regexp_matches(rest, '^TT?H') THEN
                    IF(germanic OR regexp_matches(rest, '^TH[OA]M'), 'T,T,2', '0,T,2')
                ELSE IF(two IN ('TT', 'TD'), 'T,T,2', 'T,T,1') END
            WHEN c = 'W' THEN CASE
                WHEN two = 'WR' THEN 'R,R,2'
                WHEN regexp_matches(around, '^\|W[AEIOUYH]') THEN IF(two = 'WH', 'A,A,1', 'A,F,1')
                WHEN name LIKE 'SCH%' OR regexp_matches(around, '[AEIOUY]\|W\z|[EO]\|WSK[IY]') THEN ',F,1'
                ELSE IF(regexp_matches(rest, '^WI[CT]Z'), 'TS,FX,4', ',,1') END
            WHEN c = 'X' THEN CASE
                WHEN place = 1 THEN 'S,S,1'
                WHEN regexp_matches(around, '[AO]U\|X\z') THEN ',,1'
                ELSE IF(two IN ('XC', 'XX'), 'KS,KS,2', 'KS,KS,1') END
            WHEN two = 'ZH' THEN 'J,J,2'
            WHEN c = 'Z' THEN
                IF(regexp_matches(rest, '^ZZ[OIA]') OR slavic AND regexp_matches(around, '[^T]\|'), 'S,TS,', 'S,S,')
                || run
            ELSE ',,1' END, ',') AS sound
        FROM (
            -- around is the name with a bar before the present letter; run is 2 if that letter is doubled.
            SELECT *, substr(name, place) AS rest, left(rest, 1) AS c, left(rest, 2) AS two,
                   replace(left(name, place - 1), '|', '?') || '|' || replace(rest, '|', '?') AS around,
                   IF(two = c || c, 2, 1) AS run,
                   regexp_matches(around, '[AEIOUY]\|') AS after_vowel,
                   regexp_matches(name, '^(VAN |VON |SCH)') AS germanic,
                   regexp_matches(name, 'W|K|CZ') AS slavic
            FROM ${set}_spelling
            WHERE place <= length(name)
        )
    )
),
${set}_codes AS (
    SELECT pk, left(code, 4) AS code, replace(left(alternate, 4), ' ', '') AS alternate
    FROM ${set}_surnames JOIN ${set}_spelling USING (name)
    WHERE place > length(name)
)
