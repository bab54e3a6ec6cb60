-- Which registered strategies can be served.
SELECT name, kind,
       coalesce(kind = 'native' OR (window_size IS NOT NULL AND window_size >= 1), false) AS window_ok,
       coalesce(protocol_version = 1, false) AS protocol_ok,
       coalesce(json_valid(params) AND json_type(params) = 'OBJECT', false) AS params_ok,
       coalesce(kind = 'native' OR (window_size IS NOT NULL AND window_size >= 1), false)
         AND coalesce(protocol_version = 1, false)
         AND coalesce(json_valid(params) AND json_type(params) = 'OBJECT', false) AS usable
FROM strategies
