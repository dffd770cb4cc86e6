"""A small hand-written dump with one case per merge rule.

All titles, texts and ids are made up for the tests.
"""

GOLDEN_DUMP = """<mediawiki>
  <siteinfo><sitename>Fixture</sitename></siteinfo>
  <page><title>Alpha</title><ns>0</ns><id>1</id>
    <revision><id>99</id><timestamp>2024-01-01T00:00:00Z</timestamp><format>text/x-wiki</format><text xml:space="preserve">alpha body</text></revision></page>
  <page><title>First letter</title><ns>0</ns><id>2</id><redirect title="Alpha"/>
    <revision><text>#REDIRECT [[Alpha]]</text></revision></page>
  <page><title>B</title><ns>0</ns><id>3</id><redirect title="BETA"/></page>
  <page><title>Beta</title><ns>0</ns><id>4</id>
    <revision><timestamp>2024-06-01T00:00:00Z</timestamp><format>text/x-wiki</format><text>newer</text></revision>
    <revision><timestamp>2020-01-01T00:00:00Z</timestamp><text>beta body</text></revision></page>
  <page><title>Talk:Alpha</title><ns>1</ns><id>5</id><revision><text>talk</text></revision></page>
  <page><title>Lost</title><ns>0</ns><id>6</id><redirect title="Nowhere"/>
    <revision><text>#REDIRECT [[Nowhere]]</text></revision></page>
  <page><title>Hop</title><ns>0</ns><id>7</id><redirect title="First letter"/></page>
  <page><title>Red meat</title><ns>0</ns><id>8</id><revision><text>food</text></revision></page>
  <page><title>Red Meat</title><ns>0</ns><id>9</id><revision><text/></revision></page>
  <page><title>Loop</title><ns>0</ns><id>10</id><redirect title="Loop"/></page>
  <page><title>Bare</title><ns>0</ns><id>11</id><redirect/><revision><text> a &amp; &lt;b&gt; </text></revision></page>
  <page><title>No ns</title><id>12</id><revision><text>x</text></revision></page>
</mediawiki>
"""

# doc_key -> (title, redirects, suggest.input, suggest.output, body, has_article), raw lists.
GOLDEN_RAW = {
    "alpha": ("Alpha", ["First letter"], ["Alpha", "Alpha", "Alpha", "First letter"], "Alpha",
              "alpha body", True),
    "bare": ("Bare", [], ["Bare", "Bare", "Bare"], "Bare", " a & <b> ", True),
    "beta": ("Beta", ["B", "B"], ["B", "B", "Beta", "Beta"], "BETA", "beta body", True),
    "first letter": ("First letter", ["Hop", "Hop"], ["Hop", "Hop"], "First letter", None, False),
    "loop": ("Loop", ["Loop", "Loop"], ["Loop", "Loop"], "Loop", None, False),
    "nowhere": ("Nowhere", ["Lost", "Lost"], ["Lost", "Lost"], "Nowhere", None, False),
    "red meat": ("Red Meat", [], ["Red meat", "Red meat", "Red meat", "Red Meat", "Red Meat"],
                 "Red meat", None, True),
}
