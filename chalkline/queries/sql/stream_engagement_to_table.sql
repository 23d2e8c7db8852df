FROM {{stream_engagement}}
